"""Quality rules that clean a document line by line before judging it as a whole.

Every line is tested for navigation, symbol noise, shouting and boilerplate. Failing lines are
removed; a document is rejected when the removed lines held too much of its text, when it has
too few words, or when most of its words lie in repeated three-word windows. All of it is
native column expressions over one row at a time, so nothing is shuffled and the cost is linear
in the text (times a logarithm for the repeated windows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.common import SPACE, bind, text_of

#: Characters that mark up or decorate rather than spell.
SYMBOLS = r"[#*$%&|<>]"

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Phrases of page furniture, matched in lower case anywhere in a line of at most 200 characters.
BOILERPLATE = (
    r"(all rights reserved|cookie (policy|settings)|accept (all )?cookies|privacy policy"
    r"|terms of (use|service)|enable javascript|skip to (main )?content|subscribe to our"
    r"|click here to|share on (facebook|twitter))"
)


def line_fails(line: Column) -> Column:
    """True for a line that is navigation, symbol noise, shouting or boilerplate.

    * navigation: bars or guillemets separate at least a third as many items as it has words;
    * punctuation: at least one decorating symbol, or doubled exclamation mark, for every
      four words, and at least two of them;
    * boilerplate: a phrase of page furniture in a short line.
    A blank line never fails.
    """
    spaces = F.regexp_count(line, F.lit(SPACE + "+"))
    bars = F.regexp_count(line, F.lit("[|»›]"))
    noise = F.regexp_count(line, F.lit(r"[#*$%&<>]+|!!+"))
    marked = line.rlike(r"[|»›#*$%&<>]|!!") & (
        ((bars >= 2) & (bars * 3 > spaces)) | ((noise >= 2) & (noise * 4 > spaces))
    )
    return marked | ((F.length(line) <= 200) & F.lower(line).rlike(BOILERPLATE))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice.

    Windows are compared by their 64-bit hashes. Sorting the hashes shows whether any repeat;
    only then are they sorted again with their positions, and the covered words counted from
    the gaps between the repeated windows.
    """

    def covered(starts: Column) -> Column:
        # a repeated window covers three words, or as many as lie before the next one
        return F.aggregate(
            F.transform(
                starts,
                lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))),
            ),
            F.lit(0),
            lambda total, n: total + n,
        )

    def with_positions(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(
            pairs,
            lambda s: F.filter(
                s,
                lambda x, i: (
                    (i > 0) & (F.get(s, F.greatest(i - 1, F.lit(0)))["h"] == x["h"])
                )
                | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)),
            ),
        )
        return bind(F.sort_array(F.transform(repeated, lambda x: x["i"])), covered)

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            with_positions(hashes)
        )

    windows = bind(
        words,
        lambda w: F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda first, i: F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)),
        ),
    )
    return bind(windows, count)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one struct column ``quality`` of counts, verdict and cleaned text.

    Fields: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words``, ``lost_chars`` (word
    characters in failing lines) and ``clean_text`` (the other lines). A null text counts as
    empty. An existing column of that name is replaced.
    """

    def of_lines(value: Column) -> Column:
        lines = F.split(value, "\n")
        full = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        kept = F.array_join(F.filter(lines, lambda line: ~line_fails(line)), "\n")
        words = F.regexp_extract_all(value, F.lit(WORD), F.lit(0))
        return F.struct(
            bind(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
            kept.alias("clean_text"),
            bind(
                words,
                lambda w: F.struct(
                    F.size(w).alias("n"),
                    F.length(F.array_join(w, "")).alias("chars"),
                    _repeated_words(w).alias("repeated"),
                ),
            ).alias("words"),
            F.length(value).alias("length"),
            (F.length(value) - F.length(F.regexp_replace(value, SYMBOLS, ""))).alias("n_symbols"),
        )

    def shaped(m: Column) -> Column:
        return F.struct(
            m["words"]["n"].cast("long").alias("n_words"),
            m["words"]["chars"].cast("long").alias("word_chars"),
            m["n_symbols"].cast("long").alias("n_symbols"),
            m["n_dup_lines"].cast("long").alias("n_dup_lines"),
            m["words"]["repeated"].cast("long").alias("n_repeat_words"),
            F.when(F.length(m["clean_text"]) == m["length"], F.lit(0))
            .otherwise(
                m["words"]["chars"]
                - F.length(F.regexp_replace(m["clean_text"], SPACE + "+", ""))
            )
            .cast("long")
            .alias("lost_chars"),
            m["clean_text"].alias("clean_text"),
        )

    return docs.withColumn("quality", bind(bind(text_of(text), of_lines), shaped))


def base_failed(quality: Column, min_words: int = 50, max_repeat_pct: int = 50) -> Column:
    """Too few words, or too many of them in repeated three-word windows."""
    return (quality["n_words"] < min_words) | (
        quality["n_repeat_words"] * 100 > quality["n_words"] * max_repeat_pct
    )


def is_kept(quality: Column, max_lost_pct: int = 50) -> Column:
    """The document passes the base rules and its failing lines held at most
    ``max_lost_pct`` percent of its word characters."""
    return ~base_failed(quality) & (
        quality["lost_chars"] * 100 <= quality["word_chars"] * max_lost_pct
    )


def clean_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with their failing lines removed.

    Columns and repeated rows stay as they are; an empty table gives an empty table. Where the
    documents carry ``n_chars`` it is set to the new length.
    """
    measured = measure(docs.select(F.struct(*_quoted(docs)).alias("doc"), F.col(text).alias("text")))
    # a plain filter would be pushed below the measuring and do it twice
    passed = F.filter(F.array("quality"), lambda quality: is_kept(quality))
    cleaned = measured.select("doc", F.explode(passed).alias("quality")).select("doc", "quality.clean_text")
    return cleaned.select(
        *(
            F.col("clean_text").alias(c)
            if c == text
            else F.length("clean_text").cast(docs.schema[c].dataType).alias(c)
            if c == "n_chars"
            else F.col("doc")[c].alias(c)
            for c in docs.columns
        )
    )


def _quoted(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]
