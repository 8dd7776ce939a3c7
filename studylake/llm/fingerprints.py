"""Bottom-k fingerprints of documents (Broder, 1997; Beyer et al., 2007), in built-in functions.

A sketch is the ascending array of the ``k`` smallest distinct hashes of a text's word shingles,
which is a uniform sample of them. One of fewer than ``k`` values holds them all, and what is
estimated from such sketches is exact. Sketches that are used together must have the same ``k``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    explode_outer,
    get,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from studylake.functions.columns import column
from studylake.llm.columns import evaluate_once, map_ngrams, text_or_empty, split_words

SKETCH_SIZE = 64
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def add_sketches(
    documents: DataFrame,
    text: str = "text",
    output: str = "sketch",
    k: int = SKETCH_SIZE,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add the sketch of each whole text as ``output``, in place of any column of that name.

    Case and the kind of white space are ignored. A text of fewer than ``width`` words is one
    shingle; a null text, or one without words, has the empty sketch. Rows are sketched alone, so
    equal texts get equal sketches, other columns may hold anything and an empty table stays empty.
    """
    if k < 2 or width < 1:
        raise ValueError(
            "a sketch needs two values or more, and a shingle one word or more"
        )

    def smallest(words: Column) -> Column:
        hashes = map_ngrams(
            words, width, lambda run: shiftrightunsigned(xxhash64(run), 1)
        )
        return _bottom_k(hashes, when(size(words) > 0, k).otherwise(0))

    word_hashes = transform(
        split_words(text_or_empty(text)), lambda word: xxhash64(lower(word))
    )
    return documents.withColumn(output, evaluate_once(word_hashes, smallest))


def _bottom_k(hashes: Column, k: Column | int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def merge(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the shingles of two parts together. It is the sketch of their whole text if
    the parts overlap by one word less than a shingle."""
    return _bottom_k(concat(one, other), k)


def merge_sketches_by_key(
    parts: DataFrame, keys: Sequence[str], sketch: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """One merged sketch for each value of ``keys``, null being a value like any other.

    Equal hashes are merged all over the cluster, and each task then passes on only its own ``k``
    smallest of a group, so a group may be of any size.
    """
    group = struct(*map(column, keys)).alias("group")
    hashes = parts.select(group, explode_outer(column(sketch)).alias("hash")).distinct()
    place = row_number().over(
        Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
    )
    smallest = hashes.withColumn("place", place).filter(col("place") <= k)
    merged = smallest.groupBy("group").agg(
        sort_array(collect_list("hash")).alias("hashes")
    )
    return merged.select("group.*", col("hashes").alias(sketch))


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated number of distinct shingles, with a relative error near 1 / sqrt(k - 2)."""
    share_seen = (_sketch_threshold(sketch, k).cast("double") + 1) / float(_MAX_HASH)
    return when(size(sketch) < k, size(sketch)).otherwise((k - 1) / share_seen)


def estimate_jaccard_similarity(
    one: Column, other: Column, k: int = SKETCH_SIZE
) -> Column:
    """The estimated Jaccard similarity of two texts' shingles. Two empty sketches give 1."""
    return _overlap_ratio(one, other, k, lambda a, b: array_union(a, b))


def estimate_containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has. An empty part gives 1.
    It is null if ``whole`` is so much larger that its sample reaches none of them."""
    return _overlap_ratio(part, whole, k, lambda a, _: a)


def _sketch_threshold(sketch: Column, k: int) -> Column:
    """The hash up to which a sketch lists every shingle of its text."""
    return coalesce(get(sketch, k - 1), lit(_MAX_HASH))


def _overlap_ratio(
    one: Column, other: Column, k: int, among: Callable[[Column, Column], Column]
) -> Column:
    def share(a: Column, b: Column) -> Column:
        reach = least(_sketch_threshold(a, k), _sketch_threshold(b, k))
        sample = evaluate_once(
            reach, lambda limit: F.filter(among(a, b), lambda value: value <= limit)
        )
        estimate = try_divide(size(array_intersect(a, b)), size(sample))
        return coalesce(estimate, when(size(among(a, b)) == 0, 1.0))

    return evaluate_once(one, lambda a: evaluate_once(other, lambda b: share(a, b)))


def sketch_to_hex(sketch: Column) -> Column:
    """A sketch as a string of sixteen hexadecimal digits a value."""
    return lower(
        concat_ws("", transform(sketch, lambda value: lpad(F.hex(value), 16, "0")))
    )


def sketch_from_hex(fingerprint: Column) -> Column:
    """The sketch that :func:`to_text` wrote."""
    values = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(values, lambda digits: conv(digits, 16, 10).cast("long"))
