"""Landed JSON and XML documents, on small files built here (made up for
the tests)."""

import datetime as dt

from sluice.plans import nutrition, pets

SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<nutrition>
  <daily-values>
    <total-fat units="g">60</total-fat><sodium units="mg"> 2000 </sodium>
  </daily-values>
  <food>
    <name>Oat &amp; bar</name><mfr>Mill</mfr><serving units="g">30</serving>
    <calories total="120" fat="36"/>
    <total-fat>4</total-fat><saturated-fat>0.5</saturated-fat><cholesterol>0</cholesterol>
    <sodium>80</sodium><carb>19</carb><fiber>2</fiber><protein> 3 </protein>
    <vitamins><a>0</a><b-12>4</b-12></vitamins><minerals><fe>6</fe></minerals>
  </food>
  <food>
    <name>Oat &amp; bar</name><serving units="g">60</serving>
    <calories total="240" fat="72"/>
    <total-fat>8</total-fat><saturated-fat>1</saturated-fat><cholesterol>0</cholesterol>
    <sodium>160</sodium><carb>38</carb><fiber>4</fiber><protein>6</protein>
    <vitamins><c>2</c></vitamins><minerals><ca>1</ca><fe>12</fe></minerals>
  </food>
</nutrition>"""

LATER_SHEET = """<nutrition><daily-values><sodium units="g">2.3</sodium></daily-values>
<food><name>Single</name><serving>1</serving><calories total="10" fat="1"/>
<total-fat>1</total-fat><saturated-fat>1</saturated-fat><cholesterol>1</cholesterol>
<sodium>1</sodium><carb>1</carb><fiber>1</fiber><protein>1</protein><vitamins/></food></nutrition>"""

FRACTIONAL_CALORIES = SHEET.replace('total="120"', 'total="1.5"')
NO_PROTEIN = SHEET.replace("<protein>6</protein>", "")
BROKEN = "<nutrition><food><name>cut off"
WRONG_ROOT = SHEET.replace("<nutrition>", "<menu>").replace("</nutrition>", "</menu>")


def _docs(spark, bodies):
    base = dt.datetime(2026, 2, 1)
    rows = [(f"f{i}.xml", base + dt.timedelta(hours=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, fetched_at timestamp, body string")


def test_nutrition_tables_from_one_sheet(spark):
    sheets = nutrition.parsed_sheets(_docs(spark, [SHEET]))
    foods = nutrition.numbered_foods(sheets)
    food_rows = sorted(nutrition.food_rows(foods).collect())
    assert [r.id for r in food_rows] == [1, 2]
    assert food_rows[0].name == "Oat & bar" and food_rows[0].manufacturer == "Mill"
    assert food_rows[1].manufacturer is None and food_rows[1].serving_value == 60.0
    assert nutrition.nutrient_rows(foods).count() == 14
    micros = nutrition.micro_rows(foods).collect()
    assert len(micros) == 6
    assert ("vitamin", "b-12", 4.0) in {(r.type, r.name, r.value) for r in micros}
    daily = {r.nutrient: (r.value, r.unit) for r in nutrition.daily_values_of(sheets).collect()}
    assert daily == {"total_fat": (60.0, "g"), "sodium": (2000.0, "mg")}


def test_invalid_sheets_are_quarantined_and_load_nothing(spark):
    docs = _docs(spark, [FRACTIONAL_CALORIES, NO_PROTEIN, BROKEN, WRONG_ROOT, LATER_SHEET])
    rejected = sorted(r.file_name for r in nutrition.sheet_rejects(docs).collect())
    assert rejected == ["f0.xml", "f1.xml", "f2.xml", "f3.xml"]
    foods = nutrition.food_rows(nutrition.numbered_foods(nutrition.parsed_sheets(docs))).collect()
    assert [(r.id, r.name) for r in foods] == [(1, "Single")]


def test_ids_follow_load_order_and_latest_daily_value_wins(spark):
    docs = _docs(spark, [SHEET, LATER_SHEET, SHEET])
    sheets = nutrition.parsed_sheets(docs)
    foods = sorted(nutrition.food_rows(nutrition.numbered_foods(sheets, start_after=10)).collect())
    assert [(r.id, r.name) for r in foods] == [
        (11, "Oat & bar"), (12, "Oat & bar"), (13, "Single"), (14, "Oat & bar"), (15, "Oat & bar")]
    daily = {r.nutrient: (r.value, r.unit) for r in nutrition.daily_values_of(sheets).collect()}
    assert daily["sodium"] == (2000.0, "mg")
    assert daily["total_fat"] == (60.0, "g")


def test_ids_do_not_depend_on_partitioning(spark):
    bodies = [SHEET, LATER_SHEET] * 7
    docs = _docs(spark, bodies).repartition(5)
    sheets = nutrition.parsed_sheets(docs)
    got = sorted((r.id, r.name) for r in nutrition.food_rows(nutrition.numbered_foods(sheets)).collect())
    expected = []
    next_id = 1
    for b in bodies:
        names = ["Oat & bar", "Oat & bar"] if b is SHEET else ["Single"]
        for n in names:
            expected.append((next_id, n))
            next_id += 1
    assert got == expected


def test_pets_keep_absent_and_null_apart(spark):
    body = ('{"pets": [{"name": "Ash", "species": "cat", "favFoods": ["fish", "egg"], '
            '"birthYear": 2019, "photo": "a.jpg"}, {"name": "Bo", "species": "dog"}, '
            '{"name": "Cy", "favFoods": null}]}')
    bad = ['{"pets": [', '{"other": []}', '{"pets": null}', '[1, 2]', '{"pets": [1]}']
    docs = spark.createDataFrame(
        [(f"p{i}.json", dt.datetime(2026, 2, 1), b) for i, b in enumerate([body, body] + bad)],
        "file_name string, fetched_at timestamp, body string")
    rows = pets.pet_rows(docs).collect()
    assert len(rows) == 6
    fav = {r.name: r.favFoods for r in rows}
    assert fav["Ash"].replace(" ", "") == '["fish","egg"]'
    assert fav["Bo"] is None and fav["Cy"] == "null"
    reasons = {r.file_name: r.reason for r in pets.pet_rejects(docs).collect()}
    assert reasons == {"p2.json": "invalid_json", "p3.json": "no_pets_array", "p4.json": "no_pets_array",
                       "p5.json": "no_pets_array", "p6.json": "no_pets_array"}


def test_text_behind_a_document_rejects_it(spark):
    good = '{"pets": [{"name": "Ash"}]}'
    bodies = [good, f" {good}\n", f"{good} trailing", f"{good}{good}", f"{good}, {good}", f"[{good}", f'{good}, "x"], ["']
    docs = _docs(spark, bodies)
    assert sorted(r.file_name for r in pets.pet_rejects(docs).where("reason = 'invalid_json'").collect()) == [
        f"f{i}.xml" for i in range(2, 7)]
    assert pets.pet_rows(docs).count() == 2

    kept = [LATER_SHEET, f"<!-- a - b -->\n{LATER_SHEET}\n<!-- end --> ", "<nutrition/>", "<nutrition></nutrition>"]
    behind = ["text", "<open>", "<a/>", "<nutrition/>", LATER_SHEET, "<!-- a --> text <!-- b -->", "text</nutrition>"]
    docs = _docs(spark, kept + [LATER_SHEET + x for x in behind] + ["text" + LATER_SHEET, "", "<a/>"])
    rejected = {r.file_name for r in nutrition.sheet_rejects(docs).collect()}
    assert rejected == {f"f{i}.xml" for i in range(len(kept), len(kept) + len(behind) + 3)}


def test_text_in_place_of_a_serving_or_daily_value_is_null(spark):
    sheet = SHEET.replace('<serving units="g">30<', "<serving>half a cup<").replace('<total-fat units="g">60<', '<total-fat units="g">some<')
    sheets = nutrition.parsed_sheets(_docs(spark, [sheet]))
    foods = sorted(nutrition.food_rows(nutrition.numbered_foods(sheets)).collect())
    assert [r.serving_value for r in foods] == [None, 60.0]
    assert {r.nutrient: r.value for r in nutrition.daily_values_of(sheets).collect()} == {
        "total_fat": None, "sodium": 2000.0}
