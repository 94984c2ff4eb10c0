"""Records of one person, against comparing every pair of made-up records."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tillstar.plans import people
from tillstar.plans.people import merge_customer_records, similar_names

USERS = "index long, first_name string, last_name string, date_of_birth string, phone_number string, email_address string"
FORMS = "form_id long, first_name string, last_name string, date_of_birth string, phone_number string, email_address string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        last = [i]
        for j, d in enumerate(b, 1):
            last.append(min(row[j] + 1, last[-1] + 1, row[j - 1] + (c != d)))
        row = last
    return row[-1]


def mistyped(rng, text, times):
    for _ in range(times):
        at = rng.randrange(len(text))
        text = rng.choice([text[:at] + text[at + 1 :], text[:at] + rng.choice("abc -") + text[at:], text[:at] + "x" + text[at + 1 :]]) or "q"
    return text


def test_similar_names_are_those_within_two_edits(spark):
    rng = random.Random(5)
    stems = ["li wu", "anna smith", "anna smyth-jones", "b" * 38 + " c", "maria " + "lopez de la vega " * 2, "maria " + "lopez de la vega " * 4]
    names = sorted({mistyped(rng, rng.choice(stems), rng.randint(0, 3)) for _ in range(250)})
    table = spark.createDataFrame([("g", n) for n in names] + [("other", names[0])], "`group` string, full_name string")
    got = {(r.a, r.b) for r in similar_names(table).collect()}
    assert got == {(a, b) for i, a in enumerate(names) for b in names[i + 1 :] if edits(a, b) <= 2}
    assert {len(a) for a, _ in got} >= {5, 39, 40, 41}


def test_records_are_merged_directly_and_through_others(spark):
    users = [
        (1, "Anna", "Smith", "1980-01-02", "+44 (0)20 7946 0001", "a@x"),
        (2, "NULL", "Smith", "1980-01-02", "0", "b@x"),
        (3, "Bob", "Stone", "1980-01-02", None, "c@x"),
        (10, "Carla", "Weiß", None, "0000", "d@x"),
    ]
    forms = [
        (1, "ANNA", "Smyth", "1900-01-01", "2079460001", "e@x"),
        (2, "Ana", "Smyths", "1900-01-01", None, "f@x"),
        (3, "Carla", "Weiß", None, "00000 000000", "d@x"),
        (4, "Bob", "Stone", "1980-02-30", None, "c@x"),
    ]
    got = merge_customer_records(spark.createDataFrame(users, USERS), spark.createDataFrame(forms, FORMS)).collect()
    groups = {r.record: (r.person_id, r.record_count) for r in got}
    anna = ("legacy_users:1", 3)
    assert groups == {
        "legacy_users:1": anna, "signup_forms:1": anna, "signup_forms:2": anna,
        "legacy_users:2": ("legacy_users:2", 1), "legacy_users:3": ("legacy_users:3", 1), "legacy_users:10": ("legacy_users:10", 1),
        "signup_forms:3": ("signup_forms:3", 1), "signup_forms:4": ("signup_forms:4", 1),
    }


def test_a_common_surname_and_date_do_not_compare_everyone(spark):
    rng = random.Random(7)
    firsts = {"".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(600)}
    names = spark.createDataFrame([("1900-01-01", f"{f} smith") for f in firsts], "`group` string, full_name string")
    forms = names.select("full_name", F.explode(people._deletion_forms(F.col("full_name"))).alias("form"))
    compared = Counter(r["count"] for r in forms.groupBy("form").count().collect())
    assert sum(times * n * (n - 1) // 2 for n, times in compared.items()) < len(firsts)


def test_forms_of_names_are_never_broadcast(spark, capsys):
    similar_names(spark.createDataFrame([("g", "li wu"), ("g", "li wa")], "`group` string, full_name string")).explain()
    plan = capsys.readouterr().out
    joins = [line for line in plan.splitlines() if "Join" in line and "form" in line]
    assert len(joins) == 2 and all("SortMergeJoin" in line for line in joins)
