"""Find licence statements in texts by ordered signature rules.

A text's words are compared with hundreds of regular expressions, but each
expression is tried only where its first word stands: the words of a text that
begin a rule are joined with the rules on that keyword, together with as many of
the following words as the longest rule has. Texts without any word that every
statement needs are not looked at further.

Detections overlap, as "GNU General Public License, version 3" holds the name of
the licence without a version. One that lies within another is suppressed; of
two on the same words the earlier rule stays.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.license_rules import Rule, all_rules

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Every rule and phrase has one of these in it.
SIGNS = (
    "licen", "copyright", "public domain", "creative commons", "hereby granted", "permission to use",
    "redistribution and use", "source versions", "names of its contributors",
)
RULE_TYPE = "array<struct<keyword: string, pattern: string, place: int, label: string, strength: double, phrase: boolean>>"


def spaced_words(text: Column) -> Column:
    """The words of a text in lower case, each with a space before it.

    Letters beyond ASCII change too; of those only the Kelvin sign becomes an ASCII letter.
    """
    return F.rtrim(F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit("")))), NO_WORD, " "))


def count_spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def rule_table(phrases: Mapping[str, str], rules: Sequence[Rule]) -> tuple[list[dict], int]:
    """Phrases and rules by keyword in one order, and the number of words that the longest can have."""
    found = [("", "", None, 0.0, False)]  # meets the mark that each text begins with
    found += [(phrase.split(" ")[0], phrase, label, 0.0, True) for phrase, label in phrases.items()]
    found += [(rule.pattern.split(" ")[0], rule.pattern, rule.label, rule.strength, False) for rule in rules]
    names = ("keyword", "pattern", "place", "label", "strength", "phrase")
    rows = [dict(zip(names, (k, f"^(?:{p}) " if p else "^", i, *rest))) for i, (k, p, *rest) in enumerate(found)]
    return rows, max(p.count(" ") for _, p, *_ in found) + 1


def find_licenses(docs: DataFrame, phrases: Mapping[str, str], keep: Sequence[str], rules: Sequence[Rule] | None = None, text: str = "text") -> DataFrame:
    """The licence statements in each whole text.

    ``phrases`` maps plain phrases of words to labels; all their places are
    reported, whatever else stands there. ``rules`` are all known ones unless given.

    Returns one row for each row of ``docs``: ``row`` (a struct of the columns
    ``keep``), ``n_words``, and ``found``, a list of detections by place with the
    number of their first word from 0, their length in words, label, strength, and
    whether they are places of a phrase. A null or empty text has no words and no
    detections, repeated rows stay repeated, and an empty table gives no rows.
    """
    table, longest = rule_table(phrases, all_rules() if rules is None else rules)
    keywords = sorted({rule["keyword"] for rule in table} - {""})
    ruled = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(table)), RULE_TYPE)))

    def openings(words: Column) -> Column:
        """Places where a rule may begin, with the words from there on."""
        begins = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.array_contains(F.array(*map(F.lit, keywords)), words[i]))
        return F.transform(
            begins,
            lambda i: F.struct(i.alias("start"), words[i].alias("keyword"), F.concat(F.array_join(F.slice(words, i + 1, longest), " "), F.lit(" ")).alias("rest")),
        )

    spaced = docs.select(F.monotonically_increasing_id().alias("id"), F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), spaced_words(F.col(text)).alias("words"))
    mark = F.array(F.struct(F.lit(-1).alias("start"), F.lit("").alias("keyword"), F.lit("").alias("rest")))
    hopeful = F.lit(False)
    for sign in SIGNS:
        hopeful |= F.contains("words", F.lit(sign))
    # A list of one element names the split words, which are then split once for each text.
    split = F.array(F.split(F.substr("words", F.lit(2)), " "))
    begun = F.when(hopeful, F.concat(mark, F.flatten(F.transform(split, openings)))).otherwise(mark)
    placed = spaced.select("id", "row", count_spaces(F.col("words")).cast("long").alias("n_words"), F.explode(begun).alias("at"))
    # The text's own row carries its columns; its detections need not.
    own = F.col("at.start") < 0
    matched = (
        placed.select("id", F.when(own, F.struct("row", "n_words")).alias("text"), "at.*")
        .join(F.broadcast(ruled), "keyword")
        .withColumn("length", count_spaces(F.regexp_substr("rest", F.col("pattern"))))
        .where((F.col("length") > 0) | (F.col("start") < 0))
    )
    end = F.when(~F.col("phrase"), F.col("start") + F.col("length"))
    earlier = Window.partitionBy("id").orderBy("start", F.desc("length"), "place").rowsBetween(Window.unboundedPreceding, -1)
    stays = matched.withColumn("reach", F.max(end).over(earlier)).where(F.col("phrase") | (F.col("start") < 0) | (end > F.coalesce("reach", F.lit(0))))
    detection = F.struct(F.col("start").cast("long").alias("start"), F.col("length").cast("long").alias("length"), "label", "strength", "phrase")
    return (
        stays.groupBy("id")
        .agg(F.max_by("text", F.col("start") < 0).alias("text"), F.array_sort(F.collect_list(F.when(F.col("start") >= 0, detection))).alias("found"))
        .select("text.row", "text.n_words", "found")
    )
