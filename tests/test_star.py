"""Cleaned tables, dimensions, the fact and the quality checks against rows worked out by hand."""

import datetime as dt

import pytest

from strata.plans import gold, quality
from strata.plans.star import Layers
from strata.schemas import BRONZE

D = dt.date


def _at(*day):
    return dt.datetime(*day, 9, 30)


RAW = {
    "crm_cust_info": [
        (1, "AW1", " Ann ", "Lee ", "s", "F", D(2024, 1, 2)),
        (1, "AW1", "Older", "Lee", "M", "M", D(2023, 1, 1)),
        (1, "AW1", "Undated", "Lee", "M", "M", None),
        (2, "aw2 ", "Bob", None, " M", "x", D(2024, 1, 1)),
        (3, " AW3", "Cy", "\tTab", "Single", "Female", None),
        (4, "AW4", "A", "Z", None, "m", D(2024, 1, 1)),
        (4, "AW4", "A", "Y", None, "m", D(2024, 1, 1)),
        (None, "AW9", "No", "Id", "S", "F", D(2024, 1, 1))],
    "crm_prd_info": [
        (10, "CO-RF-FR-1", "Frame", None, "r ", _at(2020, 1, 1), _at(2019, 1, 1)),
        (11, "co-rf-FR-1 ", "Frame 2", 5, "M", _at(2021, 1, 1), None),
        (12, "AC-HE-HL-9", " Helmet", -3, "S", _at(2022, 5, 5), None),
        (13, "AC-HE-HL-9", "Helmet", 7, "T", _at(2022, 5, 5), None),
        (14, "AB", None, 1, None, None, None),
        (None, "ZZ-ZZ-1", "Nut", 2, "t", _at(2020, 1, 1), None)],
    "crm_sales_details": [
        ("SO1", "fr-1", 1, 20240101, 20240105, 20240110, 10, 2, 5),
        ("SO2", "HL-9", 2, 0, 20240105, 2024011, None, 3, -4),
        ("SO3", "XX", 99, 20240110, 20240105, 20240101, 20, 2, 0),
        ("SO4", None, None, None, None, None, 7, None, None),
        ("SO5", "FR-1", 3, 20240101, 20240102, 20240103, -5, 0, 0),
        ("SO6", "XX", 1, 20240101, 20240102, 0, 9, 2, 5)],
    "erp_cust_az12": [("NASAW1", D(1980, 1, 1), "M"), ("nasAW2", D(2030, 1, 1), "female "),
                      ("AW4", D(1900, 2, 2), None), (None, None, "x")],
    "erp_loc_a101": [("AW-1", "DE"), ("AW-2", " usa"), ("A-W-2", "france "), ("AW-4", None)],
    "erp_px_cat_g1v2": [("CO_RF", "Components", "Road Frames", "Yes"), ("AC_HE", "Accessories", "Helmets", "No"),
                        ("ac_he ", " Accessories", "Helmets", "No")],
}
SALES_DATES = {"SO1": (D(2024, 1, 1), D(2024, 1, 5), D(2024, 1, 10)), "SO2": (None, D(2024, 1, 5), None),
               "SO3": (D(2024, 1, 10), D(2024, 1, 5), D(2024, 1, 1)), "SO4": (None, None, None),
               "SO5": (D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3)), "SO6": (D(2024, 1, 1), D(2024, 1, 2), None)}
SALES_AMOUNTS = {"SO1": (10, 2, 5), "SO2": (12, 3, -4), "SO3": (0, 2, 0), "SO4": (7, None, None), "SO5": (0, 0, None),
                 "SO6": (10, 2, 5)}
SILVER = {
    "crm_cust_info": [
        (1, "AW1", "Ann", "Lee", "Single", "Female", D(2024, 1, 2)),
        (2, "aw2 ", "Bob", None, "Married", "n/a", D(2024, 1, 1)),
        (3, " AW3", "Cy", "\tTab", "n/a", "n/a", None),
        (4, "AW4", "A", "Y", "n/a", "Male", D(2024, 1, 1))],
    "crm_prd_info": [
        (10, "CO_RF", "FR-1", "Frame", 0, "ROAD", D(2020, 1, 1), D(2020, 12, 31)),
        (11, "co_rf", "FR-1 ", "Frame 2", 5, "MOUNTAIN", D(2021, 1, 1), None),
        (12, "AC_HE", "HL-9", " Helmet", -3, "Other Sales", D(2022, 5, 5), D(2022, 5, 4)),
        (13, "AC_HE", "HL-9", "Helmet", 7, "Touring", D(2022, 5, 5), None),
        (14, "AB", "", None, 1, "n/a", None, None),
        (None, "ZZ_ZZ", "1", "Nut", 2, "Touring", D(2020, 1, 1), None)],
    "crm_sales_details": [(*r[:3], *SALES_DATES[r[0]], *SALES_AMOUNTS[r[0]]) for r in RAW["crm_sales_details"]],
    "erp_cust_az12": [("AW1", D(1980, 1, 1), "Male"), ("AW2", None, "Female"), ("AW4", D(1900, 2, 2), "n/a"),
                      (None, None, "n/a")],
    "erp_loc_a101": [("AW1", "GERMANY"), ("AW2", "united states"), ("AW2", "france"), ("AW4", "n/a")],
    "erp_px_cat_g1v2": RAW["erp_px_cat_g1v2"],
}
# What each check finds in the tables above.
FOUND = {
    "check_customer_id_keys": [], "check_customer_key_spaces": [(" AW3",)],
    "profile_marital_status": [("Married",), ("Single",), ("n/a",)],
    "check_product_id_keys": [(None, 1)], "check_product_name_spaces": [(" Helmet",)], "check_product_cost": [(-3,)],
    "profile_product_line": [("MOUNTAIN",), ("Other Sales",), ("ROAD",), ("Touring",), ("n/a",)],
    "check_product_dates_order": [SILVER["crm_prd_info"][2]],
    "check_bronze_due_dates": [(2024011,), (None,)],
    "check_sales_date_order": [SILVER["crm_sales_details"][2]],
    "check_sales_arithmetic": [SALES_AMOUNTS[n] for n in ("SO2", "SO3", "SO4", "SO5")],
    "check_birthdates": [(D(1900, 2, 2),)],
    "profile_erp_gender": [("Female",), ("Male",), ("n/a",)],
    "profile_countries": [("GERMANY",), ("france",), ("n/a",), ("united states",)],
    "check_category_spaces": [("ac_he ", " Accessories", "Helmets", "No")],
    "profile_maintenance": [("No",), ("Yes",)],
    "check_gold_customer_keys": [], "check_gold_product_keys": [],
    "fact_orphans": [("SO3", None, None, *SALES_DATES["SO3"], 0, 2, 0, None, None),
                     ("SO4", None, None, *SALES_DATES["SO4"], 7, None, None, None, None),
                     ("SO6", None, 1, *SALES_DATES["SO6"], 10, 2, 5, 1, None)],
}


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def layers(spark):
    raw = {name: spark.createDataFrame(rows, BRONZE[name]) for name, rows in RAW.items()}
    return Layers(spark, "", raw=raw)


@pytest.mark.parametrize("name", sorted(SILVER))
def test_cleaned_table(layers, name):
    assert _sorted(layers.silver_plain(name).collect()) == _sorted(SILVER[name])


def test_corrected_sales(spark, layers):
    raw = spark.createDataFrame([*RAW["crm_sales_details"], ("SO7", "XX", 1, 20241399, 20240102, -2024010, 9, 2, 0)],
                                BRONZE["crm_sales_details"])
    lay = Layers(spark, "", corrected=True, raw={"crm_sales_details": raw})
    got = {r["sls_ord_num"]: tuple(r)[3:] for r in lay.silver_plain("crm_sales_details").collect()}
    amounts = SALES_AMOUNTS | {"SO2": (12, 3, 4), "SO3": (20, 2, 10), "SO5": (None, 0, None)}
    want = {name: (*SALES_DATES[name], *amounts[name]) for name in SALES_DATES}
    assert got == want | {"SO7": (None, D(2024, 1, 2), None, 9, 2, 4)}


def test_customer_dimension(layers):
    rows = [tuple(r) for r in layers.dim_customers().orderBy("customer_key").collect()]
    assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
    assert [r[1] for r in rows] == [1, 2, 2, 3, 4]
    assert _sorted(r[1:] for r in rows) == _sorted([
        (1, "AW1", "Ann", "Lee", "GERMANY", "Single", "Female", D(1980, 1, 1), D(2024, 1, 2)),
        (2, "aw2 ", "Bob", None, "united states", "Married", "Female", None, D(2024, 1, 1)),
        (2, "aw2 ", "Bob", None, "france", "Married", "Female", None, D(2024, 1, 1)),
        (3, " AW3", "Cy", "\tTab", None, "n/a", "n/a", None, None),
        (4, "AW4", "A", "Y", "n/a", "n/a", "Male", D(1900, 2, 2), D(2024, 1, 1))])


HELMET = (13, "HL-9", "Helmet", "AC_HE")
OPEN_PRODUCTS = [
    (14, "", None, "AB", None, None, None, 1, "n/a", None),
    (None, "1", "Nut", "ZZ_ZZ", None, None, None, 2, "Touring", D(2020, 1, 1)),
    (11, "FR-1 ", "Frame 2", "co_rf", "Components", "Road Frames", "Yes", 5, "MOUNTAIN", D(2021, 1, 1)),
    (*HELMET, " Accessories", "Helmets", "No", 7, "Touring", D(2022, 5, 5)),
    (*HELMET, "Accessories", "Helmets", "No", 7, "Touring", D(2022, 5, 5))]


def test_product_dimension(layers):
    rows = [tuple(r) for r in layers.dim_products().orderBy("product_key").collect()]
    assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
    assert [r[1:] for r in rows[:3]] == OPEN_PRODUCTS[:3]
    assert _sorted(r[1:] for r in rows[3:]) == _sorted(OPEN_PRODUCTS[3:])


def test_product_history(layers):
    history = gold.dim_products_history(layers.silver("crm_prd_info"), layers.silver("erp_px_cat_g1v2"))
    rows = [tuple(r) for r in history.orderBy("product_version_key").collect()]
    assert [r[0] for r in rows] == list(range(1, 9))
    # By number, start and id; the helmets match two categories each.
    assert [r[1] for r in rows] == [14, None, 10, 11, 12, 12, 13, 13]
    assert _sorted(r[1:-2] for r in rows if r[-1]) == _sorted(OPEN_PRODUCTS)
    assert [(r[10], r[11], r[12]) for r in rows if r[1] == 10] == [(D(2020, 1, 1), D(2020, 12, 31), False)]


def test_sales_fact(layers):
    keys = {"SO1": [(3, 1)], "SO2": [(p, c) for p in (4, 5) for c in (2, 3)], "SO3": [(None, None)],
            "SO4": [(None, None)], "SO5": [(3, 4)], "SO6": [(None, 1)]}
    want = [(n, *pair, *SALES_DATES[n], *SALES_AMOUNTS[n]) for n, pairs in keys.items() for pair in pairs]
    fact = [(*r[:7], r[7], r[8]) for r in map(tuple, layers.fact_sales().collect())]
    assert _sorted(fact) == _sorted(want)


@pytest.mark.parametrize("name,build", [(name, build) for name, _, build in quality.SOURCE_CHECKS])
def test_quality_check(layers, name, build):
    assert _sorted(build(layers).collect()) == _sorted(FOUND[name])


def test_repeated_surrogate_keys_are_found(spark, layers):
    doubled = Layers(spark, "").use("dim_customers", layers.dim_customers().unionByName(
        layers.dim_customers().where("customer_key = 2")))
    assert [tuple(r) for r in quality.gold_customer_keys(doubled).collect()] == [(2, 2)]


def test_report_counts_every_check(layers):
    got = {r["check_name"]: (r["kind"], r["n_rows"], r["passed"]) for r in quality.report(layers).collect()}
    assert got == {name: ("profile", len(rows), None) if name.startswith("profile_") else
                   ("assertion", len(rows), not rows) for name, rows in FOUND.items()}
