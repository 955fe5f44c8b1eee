"""Document fingerprints via consistent weighted sampling (Ioffe, 2010), using only Spark built-ins.

A text is a bag of terms weighted by term frequency. For each sample, a term with weight S draws r
and c from Gamma(2, 1) and b from Uniform(0, 1), all seeded by the term's hash. Then

    t = floor(ln(S) / r + b)        a = c / exp(r * (t - b + 1))

and the term with the minimum a is selected. Two texts produce the same sample with probability
sum(min weight) / sum(max weight), their generalised Jaccard similarity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.llm.columns import extract_words

_HEX_DIGITS_PER_SAMPLE = 8
# Pruning threshold. The minimum a times the total weight is exponentially distributed and exceeds
# this value once in half a billion samples, so terms certain to exceed it are pruned before taking
# logarithms. One term per text is always kept, so no sample is missing even in that case.
_HOPELESS = 20.0


def compute_weighted_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    samples: int = 64,
) -> DataFrame:
    """Return the ``keys`` and ``fingerprint`` of each document, with eight hex digits per sample.

    Terms are the lowercased words of the full text, so identical texts have identical fingerprints.
    Null, empty and blank texts share a fingerprint distinct from all others. Null is a valid key.
    Rows with duplicate keys are merged into one, using each term's maximum weight across them.
    Other columns are ignored; empty input yields empty output. Input that is already partitioned by
    a key is not shuffled.
    """
    key_aliases = [f"key{i}" for i in range(len(keys))]
    tokenized = docs.select(*keys, extract_words(F.lower(text))).toDF(
        *key_aliases, "words"
    )
    sample = F.explode(F.sequence(F.lit(1), F.lit(samples))).alias("sample")
    sample_minima = (
        _compute_term_weights(tokenized, key_aliases)
        .select("*", sample)
        .where(
            (F.col("number") == 0) | (_ioffe_lower_bound() * F.col("total") < _HOPELESS)
        )
        .groupBy(*key_aliases, "sample")
        .agg(F.min(_ioffe_value()).alias("a"))
    )
    # The value a is determined by the term and its t, so it identifies the sample.
    code = F.shiftleft(F.col("sample").cast("long"), 32) + F.pmod(
        F.xxhash64("a"), F.lit(2**32)
    )
    codes = sample_minima.groupBy(key_aliases).agg(
        F.sort_array(F.collect_list(code)).alias("codes")
    )
    hex_codes = F.transform(
        "codes", lambda value: F.right(F.hex(value), F.lit(_HEX_DIGITS_PER_SAMPLE))
    )
    return codes.select(*key_aliases, F.lower(F.array_join(hex_codes, ""))).toDF(
        *keys, "fingerprint"
    )


def estimate_jaccard_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching samples, an unbiased estimate of generalised Jaccard similarity."""
    starts = F.sequence(F.lit(1), F.length(left_col), F.lit(_HEX_DIGITS_PER_SAMPLE))
    # Cast to binary: byte offsets are O(1), whereas character offsets require a scan.
    left, right = (F.col(name).cast("binary") for name in (left_col, right_col))

    def samples_match(start: Column) -> Column:
        return left.substr(start, F.lit(_HEX_DIGITS_PER_SAMPLE)) == right.substr(
            start, F.lit(_HEX_DIGITS_PER_SAMPLE)
        )

    return F.size(F.filter(starts, samples_match)) / F.size(starts)


def _compute_term_weights(tokenized: DataFrame, keys: list[str]) -> DataFrame:
    """Return each row's distinct terms with their index (``number``) and frequency (``weight``)."""
    hashes = F.sort_array(F.transform("words", lambda word: F.xxhash64(word)))
    empty_sentinel = F.array(F.lit(0).cast("long"))
    terms, starts = F.col("terms"), F.col("starts")
    run_boundaries = F.filter(
        F.sequence(F.lit(0), F.size(terms)),
        lambda i: ~F.get(terms, i).eqNullSafe(F.get(terms, i - 1)),
    )
    runs = F.transform(
        F.slice(starts, 1, F.size(starts) - 1),
        lambda start, i: F.struct(
            terms[start].alias("term"),
            i.alias("number"),
            (starts[i + 1] - start).alias("weight"),
        ),
    )
    return (
        tokenized.select(
            *keys,
            F.when(F.size("words") > 0, hashes)
            .otherwise(empty_sentinel)
            .alias("terms"),
        )
        .withColumn("starts", run_boundaries)
        .select(*keys, F.size(terms).alias("total"), runs.alias("runs"))
        # Use an outer explode: for an inner one, Spark infers a filter that recomputes the arrays.
        .select(*keys, "total", F.inline_outer("runs"))
    )


def _uniform_draw(draw_idx: int) -> Column:
    """Return one of four uniform draws in (0, 1), determined only by the term and the sample."""
    bits = F.xxhash64(
        F.col("term").bitwiseXOR(F.shiftleft("sample", 2).bitwiseOR(draw_idx))
    )
    return (F.shiftrightunsigned(bits, 12) + 0.5) * 2.0**-52


def _ioffe_value() -> Column:
    """Compute Ioffe's a. With r = -ln(u v) and b = -ln(v) / r, it simplifies to c u (u v)**t."""
    u = _uniform_draw(0)
    v = _uniform_draw(1)
    weight = F.col("weight")
    r = -F.ln(u * v)
    c = -F.ln(_uniform_draw(2) * _uniform_draw(3))
    t = F.floor(F.ln(weight / v) / r)
    return c * u * F.when(weight * u < 1, 1.0).otherwise(F.pow(u * v, t))


def _ioffe_lower_bound() -> Column:
    """Compute a lower bound on Ioffe's a without logarithms. If S u < 1, then t is 0."""
    u = _uniform_draw(0)
    v = _uniform_draw(1)
    weight = F.col("weight")
    return (
        (1 - _uniform_draw(2) * _uniform_draw(3))
        * u
        * F.when(weight * u < 1, 1.0).otherwise(v / weight)
    )
