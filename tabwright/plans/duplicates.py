"""Listings that are one business under different spellings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.groups import linked_groups
from tabwright.session import fresh_dir

FIELDS = ["name", "address", "city", "state"]


def _words(text: str) -> Column:
    """The words of a text in lower case; NULL has none."""
    split = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_sort(F.filter(split, lambda w: w != ""))


def _word_errors(a: Column, b: Column) -> Column:
    """Letters to change to get from one word to the other, two swapped ones counting as one. One
    word may be the other cut short, which counts as a quarter. Numbers are never cut, and a wrong
    digit counts twice, since it is what tells the branches of a chain apart."""
    short = F.when(F.length(a) <= F.length(b), a).otherwise(b)
    long = F.when(F.length(a) <= F.length(b), b).otherwise(a)
    letters = lambda w: F.array_sort(F.split(w, ""))
    # the cheap tests come first, since most words have nothing in common
    swapped = (F.length(a) == F.length(b)) & (F.call_function("translate", a, b, F.lit("")) == "") & (letters(a) == letters(b))
    weight = F.when(swapped, 0.5).otherwise(1.0) * F.when(F.substring(short, 1, 1).between("0", "9"), 2.0).otherwise(1.0)
    cut = F.levenshtein(short, F.substring(long, 1, F.length(short))) + 0.25
    can_be_cut = (F.substring(a, 1, 1) == F.substring(b, 1, 1)) & short.rlike(r"\A\p{L}{2}")
    return F.least(F.levenshtein(a, b) * weight, F.when(can_be_cut, cut))


def _errors(a: Column, b: Column) -> Column:
    """The errors between two lists of words in any order: each word meets its nearest."""

    def one_way(x: Column, y: Column) -> Column:
        def nearest(w: Column) -> Column:
            best = F.array_min(F.transform(y, lambda v: _word_errors(w, v)))
            return F.coalesce(best, F.length(w).cast("double"))

        changed = F.filter(x, lambda w: ~F.array_contains(y, w))
        return F.aggregate(F.transform(changed, nearest), F.lit(0.0), lambda total, e: total + e)

    return F.greatest(one_way(a, b), one_way(b, a))


def _meeting_points() -> Column:
    """Keys of which two spellings of a business share one unless they differ a lot: the house number
    with a word of the street or the first letter of a word of the name, or the number short of a
    digit with the beginnings of words of both."""
    numbers = F.filter("address_words", lambda w: w.rlike(r"\A[0-9]"))
    streets = F.filter("address_words", lambda w: w.rlike(r"\A\p{L}"))
    shortened = F.flatten(
        F.transform(
            numbers,
            lambda n: F.concat(
                F.array(n),
                F.transform(
                    F.sequence(F.lit(1), F.length(n)),
                    lambda i: F.concat(F.substring(n, F.lit(1), i - 1), F.substring(n, i + 1, F.length(n))),
                ),
            ),
        )
    )
    crossed = lambda words, others: F.flatten(
        F.transform(words, lambda w: F.transform(others, lambda o: F.concat_ws(" ", w, o)))
    )
    beginnings = lambda words, letters: F.array_distinct(F.transform(words, lambda w: F.substring(w, 1, letters)))
    whole = F.filter(streets, lambda w: F.length(w) > 2)
    keys = F.concat(
        crossed(F.concat(whole, beginnings("name_words", 1)), numbers),
        crossed(crossed(beginnings("name_words", 3), beginnings(streets, 3)), shortened),
    )
    return F.array_distinct(F.transform(keys, lambda key: F.xxhash64("state", key)))


def same_businesses(listings: DataFrame, most_errors: float = 6.0) -> DataFrame:
    """``listing_id`` and ``entity_id``, the smallest listing_id of the same business.

    Listings are one business if their name, address and city differ by at most ``most_errors``
    letters in all (the city by two at most), whatever the order, case and abbreviation of the words,
    and their state is the same. Texts spelled alike are compared once, however many listings carry them; only spellings
    that share a house number, give or take a digit, and a word or its beginning meet, each pair once. A listing without a name or an address is only the
    same as one spelled like it.
    """
    words = {f"{c}_words": _words(c) for c in ("name", "address", "city")}
    state = F.upper(F.trim(F.coalesce("state", F.lit("")))).alias("state")
    spelled = listings.select("listing_id", state, *(v.alias(k) for k, v in words.items()))
    spelling = ["state", *words]
    known = (F.size("name_words") > 0) & (F.size("address_words") > 0)
    spellings = spelled.where(known).groupBy(*spelling).agg(F.min("listing_id").alias("first_id"))
    spellings = spellings.withColumn("id", F.monotonically_increasing_id())
    path = os.path.join(fresh_dir(listings.sparkSession, "same-businesses"), "spellings")
    spellings.write.parquet(path)
    spellings = listings.sparkSession.read.schema(spellings.schema).parquet(path)

    met = spellings.select("id", F.explode(_meeting_points()).alias("at"))
    other = met.select("at", F.col("id").alias("other_id"))
    pairs = met.join(other.hint("merge"), "at").where("id < other_id").select("id", "other_id").distinct()
    compared = spellings.select("id", "first_id", *words)
    other = compared.select(F.col("id").alias("other_id"), F.struct("first_id", *words).alias("other"))
    pairs = pairs.join(compared.hint("merge"), "id").join(other.hint("merge"), "other_id")
    errors = {w: _errors(F.col(w), F.col("other")[w]) for w in words}
    # name and address within a state say nearly all; a city cut short and misspelled says little
    rest = errors["address_words"] + F.least(errors["city_words"], F.lit(2.0))
    alike = pairs.withColumn("name_errors", errors["name_words"]).where(F.col("name_errors") <= most_errors)
    links = alike.where(F.col("name_errors") + rest <= most_errors).select(
        F.col("first_id").alias("a"), F.col("other.first_id").alias("b")
    )
    groups = linked_groups(links).withColumnRenamed("node", "first_id")
    entities = spellings.join(groups, "first_id", "left").select(
        *spelling, F.coalesce("group", "first_id").alias("entity_id")
    )
    return spelled.join(entities, spelling, "left").select(
        "listing_id", F.coalesce("entity_id", "listing_id").alias("entity_id")
    )


def publish_businesses(listings: DataFrame, out: str) -> DataFrame:
    """Write which business each listing is to ``entities`` and the table with every business once,
    as its first listing has it, to ``businesses``. Returns the entities."""
    found = same_businesses(listings)
    found.write.parquet(os.path.join(out, "entities"))
    entities = listings.sparkSession.read.schema(found.schema).parquet(os.path.join(out, "entities"))
    first = entities.select(F.col("entity_id").alias("listing_id")).distinct()
    listings.join(first, "listing_id", "left_semi").write.parquet(os.path.join(out, "businesses"))
    return entities
