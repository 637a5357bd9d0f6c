"""Address corrections against a plain search of the whole lookup."""

from __future__ import annotations

from starloom.operators.addresses import nearest_places
from starloom.plans import audits
from starloom.plans.tourism import Sources
from starloom.session import scratch_folder
from starloom.sources.storage import Warehouse
from tests.conftest import data_dir


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_repair(zipcode, town, lookup):
    name = (town or "").strip(" ").lower()
    if zipcode is None and not name:
        return None, 0, None, None
    far = lambda z, c: (edits(name, c.strip(" ").lower()) if name else 0) + (edits(str(zipcode), str(z)) if zipcode is not None else 0)
    distances = [(far(*entry), *entry) for entry in lookup]
    least = min(d[0] for d in distances)
    best = [d[1:] for d in distances if d[0] == least]
    return (least, len(best), *(best[0] if len(best) == 1 else (None, None)))


def test_repairs_and_the_repaired_table(spark):
    root = data_dir("odd")
    src = Sources(spark, root)
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in audits.repair_addresses(spark, root, warehouse).collect()}
    lookup = sorted({(r["zipcode"], r["city"]) for r in src.all("belgium_zip_code").collect()})
    addresses = src.all("address").collect()
    wrong = {(r["snapshot"], r["address_id"]): (r["zipcode"], r["municipality"]) for r in addresses if (r["zipcode"], r["municipality"]) not in set(lookup)}
    assert set(got) == set(wrong) and wrong
    known = {}
    for place in list(dict.fromkeys(wrong.values()))[:60]:  # the plain search is slow
        known[place] = plain_repair(*place, lookup)
    for key, place in wrong.items():
        assert got[key][:2] == place and (place not in known or got[key][2:] == known[place])
    repaired = warehouse.read("address")
    assert repaired.count() == len(addresses) and repaired.columns == src.all("address").columns
    assert nearest_places(repaired, src.all("belgium_zip_code")).where("candidates = 1").count() == 0


def test_missing_parts_and_ties(spark):
    lookup = [(1000, "Brussel"), (1000, "Bruxelles"), (2000, "Antwerpen"), (2018, "Antwerpen"), (9000, "Gent")]
    rows = [(1, 9000, " GENT "), (2, 9001, "Gent"), (3, None, "gnt"), (4, 2000, None), (5, None, "Antwerpen"), (6, None, "  "), (7, 1000, ""), (8, 9000, "Gent")]
    got = nearest_places(spark.createDataFrame(rows, "id int, zipcode int, municipality string"),
                         spark.createDataFrame(lookup, "zipcode int, city string")).collect()
    assert {r["id"]: tuple(r)[3:] for r in got} == {i: plain_repair(z, m, lookup) for i, z, m in rows if i != 8}


def test_pairs_with_the_lookup_are_never_sorted(spark):
    rows = spark.createDataFrame([(1, 9001, "Gent")], "id int, zipcode int, municipality string")
    found = nearest_places(rows, spark.createDataFrame([(9000, "Gent")], "zipcode int, city string"))
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
