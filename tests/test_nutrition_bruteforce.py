"""The nutrition jobs against a plain-Python reading of the same sheets."""

import math
import os
import re
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from sluice.plans import nutrition

MEASURES = ["total-fat", "saturated-fat", "cholesterol", "sodium", "carb", "fiber", "protein"]
INT = re.compile(r"\s*[+-]?\d+\s*")
NUM = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*")


def _valid(root):
    if root.tag != "nutrition":
        return False
    for food in root.findall("food"):
        name, serving, cal = food.find("name"), food.find("serving"), food.find("calories")
        if name is None or serving is None or serving.text is None or cal is None:
            return False
        if not all(INT.fullmatch(cal.get(a) or "") for a in ("total", "fat")):
            return False
        for m in MEASURES:
            e = food.find(m)
            if e is None or not NUM.fullmatch(e.text or ""):
                return False
        for group in ("vitamins", "minerals"):
            g = food.find(group)
            if g is not None and not all(NUM.fullmatch(c.text or "") for c in g):
                return False
    return True


def _expected(docs: pd.DataFrame):
    docs = docs.sort_values(["fetched_at", "file_name"])
    foods, nutrients, micros, daily, rejects = [], [], [], {}, set()
    next_id = 1
    for row in docs.itertuples():
        try:
            root = ET.fromstring(row.body.encode("utf-8"))
        except ET.ParseError:
            rejects.add(row.file_name)
            continue
        if not _valid(root):
            rejects.add(row.file_name)
            continue
        dv = root.find("daily-values")
        for child in (dv if dv is not None else []):
            daily[child.tag.replace("-", "_")] = (float(child.text.strip()), child.get("units"))
        for food in root.findall("food"):
            mfr = food.find("mfr")
            serving, cal = food.find("serving"), food.find("calories")
            foods.append((next_id, food.find("name").text.strip(), None if mfr is None else mfr.text,
                          float(serving.text.strip()), serving.get("units"),
                          int(cal.get("total").strip()), int(cal.get("fat").strip())))
            for m in MEASURES:
                nutrients.append((next_id, m.replace("-", "_"), float(food.find(m).text.strip())))
            for group, label in (("vitamins", "vitamin"), ("minerals", "mineral")):
                g = food.find(group)
                for c in (g if g is not None else []):
                    micros.append((next_id, label, c.tag, float(c.text.strip())))
            next_id += 1
    return foods, nutrients, micros, daily, rejects


def _same(a, b):
    def norm(rows):
        return sorted(tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in r)
                      for r in rows)
    return norm(a) == norm(b)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_nutrition_matches_plain_reading(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    docs = pd.read_parquet(os.path.join(data_dir, "nutrition_docs.parquet"))
    foods, nutrients, micros, daily, rejects = _expected(docs)
    assert _same([tuple(r) for r in nutrition.nutrition_foods(spark, data_dir).collect()], foods)
    assert _same([tuple(r) for r in nutrition.nutrition_food_nutrients(spark, data_dir).collect()], nutrients)
    assert _same([tuple(r) for r in nutrition.nutrition_food_micros(spark, data_dir).collect()], micros)
    got_daily = {r.nutrient: (r.value, r.unit) for r in nutrition.nutrition_daily_values(spark, data_dir).collect()}
    assert got_daily == daily
    assert {r.file_name for r in nutrition.nutrition_doc_rejects(spark, data_dir).collect()} == rejects
    if folder == "sf0.1":
        assert rejects
