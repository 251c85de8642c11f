"""Document fingerprints that tell how much of two texts agrees in the same order (order MinHash).

A text is cut into pieces of at most eight characters within words; three pieces in a row are a
k-mer.  Equal k-mers of one text are numbered, so that repeats count.  Each hash function selects the
two numbered k-mers with the smallest values, and the fingerprint holds a hash of the two in the
order in which they stand in the text.  An edit that moves text changes that order, as it changes the
edit distance.

Everything is built from array functions inside the JVM.  An element is one 64-bit number, a hash
above and a place below, because arrays of numbers sort fastest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = r"[^\x20\x09-\x0D]{1,8}"
FUNCTIONS = 16
#: The smallest numbered k-mers of a text, among which every hash function selects.
SELECTED = 64
PLACE_BITS = 24
PLACES = (1 << PLACE_BITS) - 1

#: Successive columns, each made from the ones before.
STEPS = {
    # Pieces of the text.
    "pieces": rf"regexp_extract_all(coalesce(text, ''), r'{PIECE}', 0)",
    # Hash and place of each k-mer, equal ones next to each other.
    "kmers": f"""if(size(pieces) = 0, cast(array() AS array<bigint>), sort_array(transform(
        sequence(0, greatest(size(pieces) - 3, 0)),
        i -> (xxhash64(get(pieces, i), get(pieces, i + 1), get(pieces, i + 2)) & ~{PLACES}L) | (i & {PLACES}L))))""",
    # Where the k-mers of one kind begin.
    "heads": f"""if(size(kmers) = 0, cast(array() AS array<int>), filter(sequence(0, size(kmers) - 1),
        i -> i = 0 OR shiftright(get(kmers, i), {PLACE_BITS}) <> shiftright(get(kmers, i - 1), {PLACE_BITS})))""",
    # Hash of each k-mer with its number among equal ones, and its place; the smallest of them.
    "smallest": f"""slice(sort_array(flatten(transform(heads, (head, g) -> transform(
        sequence(head, coalesce(get(heads, g + 1), size(kmers)) - 1),
        i -> (xxhash64(shiftright(get(kmers, i), {PLACE_BITS}), i - head) & ~{PLACES}L)
             | (get(kmers, i) & {PLACES}L))))), 1, {SELECTED})""",
    # The same in text order: place above, 39 bits of the hash below.
    "ordered": f"""sort_array(transform(smallest, x -> shiftleft(x & {PLACES}L, 39)
        | shiftrightunsigned(x, 25)))""",
    # For each hash function, the two that it makes smallest, by their number in text order.
    "picks": f"""transform(sequence(1, {FUNCTIONS}), f -> transform(slice(sort_array(transform(ordered,
        (x, i) -> (xxhash64(x & {(1 << 39) - 1}L, f) & ~{SELECTED - 1}L) | i)), 1, 2), x -> cast(x & {SELECTED - 1}L AS int)))""",
    "fingerprint": f"""if(size(pieces) = 0, '', array_join(transform(picks, p -> right(lpad(hex(xxhash64(
        get(ordered, array_min(p)) & {(1 << 39) - 1}L, get(ordered, array_max(p)) & {(1 << 39) - 1}L)), 16, '0'), 8)), ''))""",
}


def add_fingerprint(documents: DataFrame, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each whole text: 16 groups of 8 hexadecimal digits.

    Equal texts have equal fingerprints; white space doesn't count.  A text without words (null, empty
    or blank) has the fingerprint ``""``.  A column of that name is replaced; all others pass through.
    """
    columns = [c for c in documents.columns if c != name]
    rows = documents.select(F.struct(*columns).alias("row"), F.col(text_column).alias("text"))
    for step, expression in STEPS.items():
        rows = rows.withColumn(step, F.expr(expression))
    return rows.select("row.*", F.col("fingerprint").alias(name))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal groups of two fingerprints, from 0 to 1; two without words are alike."""
    same = sum(((F.substring(a, at, 8) == F.substring(b, at, 8)).cast("int") for at in range(1, 8 * FUNCTIONS, 8)),
               F.lit(0))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(same / FUNCTIONS)
