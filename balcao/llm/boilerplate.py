"""Removing the lines that a site repeats on many of its pages, with built-in functions only.

Lines are counted by 64-bit hashes, and summed inside each task before the shuffle, so neither a
large site nor a common line is a hot key. What is left for a site is short whatever its size: a
line must be on over `max_ratio` of its pages, so there are fewer such lines than the mean number of
lines of a page divided by that ratio. This list is joined to the pages, with large sites salted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    isnotnull,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from balcao.llm.columns import let, sanitized_text, unique_column_name, expand_struct
from balcao.operators.joins import lookup, annotate_hot_keys
from balcao.sources.scratch import stash

_INLINE_WHITESPACE = " \t\v\f\r"


def find_boilerplate_lines(
    pages: DataFrame, site: str = "source", max_ratio: float = 0.01, min_pages: int = 3
) -> DataFrame:
    """The lines that are on over `max_ratio` of a site's pages, and on at least `min_pages`.

    The columns are `site_hash`, `line_hash`, `n_pages` and `site_pages`.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("The ratio must be above 0, and at most 1.")
    by_site = pages.select(
        xxhash64(site).alias("site_hash"), _split_lines().alias("lines")
    )
    by_site = annotate_hot_keys(by_site, ["site_hash"])
    totals = by_site.groupBy("site_hash").agg(count("*").alias("site_pages"))
    distinct_lines = array_distinct(transform("lines", lambda line: _line_hash(line)))
    repeated = (
        by_site.select("site_hash", explode(distinct_lines).alias("line_hash"))
        .filter(col("line_hash") != _line_hash(lit("")))
        .groupBy("site_hash", "line_hash")
        .agg(count("*").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
    )
    shares = lookup(repeated, totals, "site_hash", "inner")
    return shares.filter(col("n_pages") / col("site_pages") > max_ratio)


def remove_boilerplate(
    pages: DataFrame, site: str = "source", max_ratio: float = 0.01, min_pages: int = 3
) -> DataFrame:
    """Every row, with its site's boilerplate taken out of `text`, and `n_lines` and `n_removed`.

    Lines end at `\\n` and are compared without the white space around them. Each row is a page,
    repeated or not, and counts once for a line however often it holds it. A share of exactly
    `max_ratio` is not too much, and `min_pages` protects small sites. Blank lines always stay.

    Rows with a null site form one site. A null text stays null, and like an empty one is a page
    with one blank line. A page of nothing but boilerplate stays, with an empty text. The work is
    close to linear in the length of a text.
    """
    site_hash = unique_column_name(pages, "site_hash")
    listed = unique_column_name(pages, "boilerplate")
    lists = (
        find_boilerplate_lines(pages, site, max_ratio, min_pages)
        .groupBy(col("site_hash").alias(site_hash))
        .agg(sort_array(collect_list("line_hash")).alias(listed))
    )
    keyed = annotate_hot_keys(pages.withColumn(site_hash, xxhash64(site)), [site_hash])

    def cleaned(lines: Column) -> Column:
        own_lines = F.filter(
            lines, lambda line: ~_is_in_sorted_array(_line_hash(line), col(listed))
        )
        return let(
            own_lines,
            lambda kept: struct(
                when(isnotnull("text"), array_join(kept, "\n")).alias("text"),
                size(lines).cast("long").alias("n_lines"),
                (size(lines) - size(kept)).cast("long").alias("n_removed"),
            ),
        )

    joined = lookup(keyed, stash(lists), site_hash)
    return expand_struct(joined, let(_split_lines(), cleaned)).drop(site_hash, listed)


def _split_lines() -> Column:
    return split(sanitized_text(), "\n")


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_INLINE_WHITESPACE)))


def _is_in_sorted_array(value: Column, ordered: Column) -> Column:
    """Binary search in a sorted array, which may be null. Each step settles one bit."""
    bits = sequence(log2(coalesce(array_size(ordered), lit(1))).cast("int"), lit(0))

    def search(wanted: Column) -> Column:
        def advance(place: Column, bit: Column) -> Column:
            further = place + F.pow(2, bit).cast("int")
            return when(get(ordered, further) <= wanted, further).otherwise(place)

        return get(ordered, aggregate(bits, lit(0), advance)).eqNullSafe(wanted)

    return let(value, search)
