"""Records of one person across the customer table and hand-typed sign-ups.

Two records belong together if their full names are at most two edits apart and
they share a date of birth or a phone number. Comparing everyone who shares one
of these fails where many do, such as on a form's default date. Instead, names
are looked up by what is left of them:

* Names two edits apart become equal once up to two characters are deleted from
  each. So every name is listed under all its forms with up to two deletions,
  and only names with a common form are compared.
* The forms of a long name would be too many. If its length is cut into three
  pieces, two edits leave one piece whole and move it by at most two places. So
  long names meet where one holds a piece of the other.

Equal names with one date or number are one entry, however many records have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import rules
from tillstar.functions.dates import parse_date
from tillstar.functions.text import normalize_phone, null_sentinels
from tillstar.operators.components import connected_components

EDITS = 2
# Names up to the first length are listed by deletions, from the second on by pieces.
# Names of both kinds can be two edits apart, so those in between are listed both ways.
DELETIONS_TO = 40
PIECES_FROM = DELETIONS_TO - EDITS + 1


def person_records(table: DataFrame, name: str, id_column: str) -> DataFrame:
    """Names, birth dates and phone numbers of a table as ``record, full_name, born, phone``."""
    read = null_sentinels(table, rules.NULL_TEXT, ["first_name", "last_name", "date_of_birth", "phone_number"])
    phone = normalize_phone("phone_number")
    return read.select(
        F.concat(F.lit(f"{name}:"), F.col(id_column).cast("string")).alias("record"),
        F.lower(F.concat("first_name", F.lit(" "), "last_name")).alias("full_name"),
        parse_date("date_of_birth").cast("string").alias("born"),
        F.when(phone != "", phone).alias("phone"),
    )


def _without_one(text: Column) -> Column:
    """All forms of a text with one character deleted."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))


def _deletion_forms(name: Column) -> Column:
    """The text with none, one and two characters deleted, as hashes."""
    once = F.array_distinct(_without_one(name))
    twice = F.flatten(F.transform(once, _without_one))
    return F.array_distinct(F.transform(F.concat(F.array(name), once, twice), lambda form: F.xxhash64(form)))


def _piece(length: Column, number: int) -> tuple[Column, Column]:
    """Start, counted from 1, and size of one of three pieces of a text of that length."""
    start, end = F.floor(length * number / 3), F.floor(length * (number + 1) / 3)
    return (start + 1).cast("int"), (end - start).cast("int")


def _pieces(name: Column) -> Column:
    """A long name's own three pieces, each with its number and the name's length."""
    own = []
    for number in range(EDITS + 1):
        start, size = _piece(F.length(name), number)
        own.append(F.xxhash64(F.length(name), F.lit(number), F.substr(name, start, size)))
    return F.array(*own)


def _possible_pieces(name: Column) -> Column:
    """The pieces that names up to two edits away may share with this one."""
    found = []
    for longer in range(-EDITS, EDITS + 1):
        length = F.length(name) + longer
        for number in range(EDITS + 1):
            start, size = _piece(length, number)
            found += [
                F.xxhash64(length, F.lit(number), F.substr(name, F.greatest(start + shift, F.lit(1)), size))
                for shift in range(-EDITS, EDITS + 1)
            ]
    return F.array_distinct(F.array(*found))


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of different names of one group that are at most two edits apart: ``group, a, b`` with a < b.

    ``names`` has distinct rows of ``group`` and ``full_name``.
    """
    # Most dates and numbers belong to one name only and need no comparison.
    shared = names.groupBy("group").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("group")
    names = names.join(shared, "group")
    short = names.filter(F.length("full_name") <= DELETIONS_TO)
    long = names.filter(F.length("full_name") >= PIECES_FROM)

    def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        a = left.withColumnRenamed("full_name", "a")
        # Names have about a hundred forms each, which Spark's size estimate leaves out. Without
        # the hint it would broadcast them all through the driver.
        return a.join(right.withColumnRenamed("full_name", "b").hint("merge"), ["group", "form"])

    forms = short.withColumn("form", F.explode(_deletion_forms(F.col("full_name"))))
    near = pairs(forms, forms).filter(F.col("a") < F.col("b"))
    own = long.withColumn("form", F.explode(_pieces(F.col("full_name"))))
    possible = long.withColumn("form", F.explode(_possible_pieces(F.col("full_name"))))
    far = pairs(own, possible).filter(F.col("a") != F.col("b"))
    found = near.unionByName(far).select("group", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return found.filter(F.levenshtein("a", "b", EDITS) >= 0)


def merge_customer_records(users: DataFrame, signups: DataFrame) -> DataFrame:
    """One row per record with ``person_id``, the smallest record of the person, and ``record_count``."""
    records = person_records(users, "legacy_users", "index").unionByName(person_records(signups, "signup_forms", "form_id"))
    keys = F.array(F.concat(F.lit("born "), "born"), F.concat(F.lit("phone "), "phone"))
    keyed = records.filter(F.col("full_name").isNotNull()).select("record", "full_name", F.explode(keys).alias("group"))
    keyed = keyed.filter(F.col("group").isNotNull())
    # The first record of each name and group stands for all of them.
    firsts = keyed.groupBy("group", "full_name").agg(F.min("record").alias("first"))
    same_name = keyed.join(firsts, ["group", "full_name"]).select(F.col("record").alias("src"), F.col("first").alias("dst"))
    alike = similar_names(firsts.select("group", "full_name"))
    for side, end in (("a", "src"), ("b", "dst")):
        alike = alike.join(firsts.select("group", F.col("full_name").alias(side), F.col("first").alias(end)), ["group", side])
    links = same_name.unionByName(alike.select("src", "dst")).filter(F.col("src") != F.col("dst"))
    people = connected_components(links, records.select("record"))
    sizes = people.groupBy("component").agg(F.count(F.lit(1)).alias("record_count"))
    return people.join(sizes, "component").select(
        F.col("node").alias("record"), F.col("component").alias("person_id"), "record_count"
    )
