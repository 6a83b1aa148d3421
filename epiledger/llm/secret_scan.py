"""Secret detection with regexes and two character-level Markov models, using only Spark built-ins.

One first-order model describes random strings and the other ordinary identifiers. A token is
reported if the log-likelihood ratio favours the random model. The ratio lookup table has one entry
per ASCII bigram, so it is embedded in the query plan and the scan needs no shuffle.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    explode,
    get,
    greatest,
    initcap,
    isnotnull,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from epiledger.functions.arrays import scan
from epiledger.llm.corpus import text_or_empty

SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT_PREFIX_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_ASSIGNMENT_PATTERN = _ASSIGNMENT_PREFIX_PATTERN + r"([A-Za-z0-9+/_.=-]+)"
_MIN_ASSIGNED_CHARS = 12
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = r"[0-9a-f]{16,}"
_LONG_TOKEN_CHARS = 20
# Phone numbers, timestamps and card numbers look as random as keys, so scores cannot separate them.
_NUMBER_PATTERN = rf"\A[^A-Za-z]{{1,{_LONG_TOKEN_CHARS - 1}}}\z"

_TOKEN_CHARACTERS = "A-Za-z0-9+/_-"
_ALPHABET_SIZE = 66
_ASCII_SIZE = 128

# Words that are common in source code identifiers, regardless of the corpus language.
_CODE_WORDS = """
    abstract access account action add application array async attribute auth base64 batch buffer
    build button cache call change check child class click client column command component config
    connection content context controller convert count create current data default delete display
    document element empty enable error event exception execute factory field file filter find first
    format from function get global group handler header http image index input instance interface
    item json key label last layout length library link list load local lock manager map max message
    method model module name network new next node number object offset option output package page
    parameter parse path policy pool position process property provider public query queue read
    remove request resource response result return row runtime schema search select server service
    session set size source start state status stream string system table target template test text
    thread timeout to type update url user utf8 util v2 valid value version view window with write
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Stores ln P(b | a, random) - ln P(b | a, ordinary) per bigram at index ``128 * a + b``."""

    log_ratios: list[float]

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per bigram of an ASCII token of length 2 or more."""
        # Spark constant-folds this, which is much cheaper to plan than 16,384 literals.
        lookup = split(lit(",".join(map(repr, self.log_ratios))), ",").cast(
            "array<double>"
        )
        total = aggregate(
            _bigram_indices(token), lit(0.0), lambda acc, bigram: acc + lookup[bigram]
        )
        return total / (length(token) - 1)


def fit_secret_model(samples: DataFrame, smoothing: float = 0.5) -> SecretModel:
    """Train both Markov models on the ``sample`` text column and its ``is_secret`` label.

    Rows with nulls are ignored, and samples are split on non-token characters. If there are no
    samples, every score is 0.
    """
    tokens = regexp_extract_all("sample", lit(f"[{_TOKEN_CHARACTERS}]{{2,}}"), 0)
    bigrams = (
        samples.filter(col("is_secret").isNotNull())
        .select("is_secret", explode(tokens).alias("token"))
        .select("is_secret", explode(_bigram_indices(col("token"))).alias("step"))
    )
    bigram_counts = Counter()
    context_counts = Counter()
    for label, bigram, count in bigrams.groupBy("is_secret", "step").count().collect():
        bigram_counts[label, bigram] = count
        context_counts[label, bigram // _ASCII_SIZE] += count

    def probability(label: bool, bigram: int) -> float:
        total = (
            context_counts[label, bigram // _ASCII_SIZE] + smoothing * _ALPHABET_SIZE
        )
        return (bigram_counts[label, bigram] + smoothing) / total

    ratios = (
        probability(True, bigram) / probability(False, bigram)
        for bigram in range(_ASCII_SIZE**2)
    )
    return SecretModel([round(math.log(ratio), 4) for ratio in ratios])


def generate_labelled_samples(
    docs: DataFrame, samples_per_source: int = 5000
) -> DataFrame:
    """Generate synthetic training samples for a corpus with no labelled secrets.

    Produces up to ``samples_per_source`` from each of three sources: random keys in common
    encodings, identifiers built from common source code words, and identifiers built from words in
    ``docs``. Sampling is hash-based, so it is deterministic.
    """
    ids = docs.sparkSession.range(samples_per_source, numPartitions=1)
    digest = sha2(col("id").cast("string"), 256)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/=", "")
    case_variants = [upper(alphanumeric), lower(alphanumeric)]
    encodings = array(digest, base64, translate(base64, "+/", "-_"), *case_variants)
    keys = ids.select(_select_by_modulo(encodings, col("id")).alias("sample"))

    vocabulary = split(lit(" ".join(_CODE_WORDS)), " ")
    sampled_words = [
        _select_by_modulo(vocabulary, xxhash64("id", lit(i))) for i in range(4)
    ]
    code_phrases = ids.select(array(*sampled_words).alias("words"))

    text = text_or_empty(docs["text"])
    excerpt = substring(text, pmod(F.hash(text), length(text) + 1), 80)
    words = regexp_extract_all(lower(excerpt), lit(r"(?<=\s)[a-z]{2,}+(?=[\s.,])"), 0)
    corpus_phrases = (
        docs.select(words.alias("words"))
        .distinct()
        .orderBy(xxhash64("words"))
        .limit(samples_per_source)
    )
    identifiers = code_phrases.union(corpus_phrases).select(
        _build_identifier(col("words")).alias("sample")
    )
    return keys.withColumn("is_secret", lit(True)).union(
        identifiers.withColumn("is_secret", lit(False))
    )


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_chars: int = _MIN_ASSIGNED_CHARS,
    min_score: float = 0.5,
    min_total_score: float = 9.5,
) -> DataFrame:
    """Add a ``spans`` column with the ``(kind, start, end)`` of each secret in the full ``text``.

    The kinds are ``assign`` (a name such as ``password`` with its value of 12 or more characters),
    ``access`` (an access key id), ``hex`` (16 or more hex digits) and ``random`` (a token of at
    least ``min_chars`` characters whose score under ``model`` exceeds ``min_score``).

    A few rare letters can inflate the mean score of a short word, so the total log-likelihood ratio
    of a ``random`` token must also exceed ``min_total_score``. The default is equivalent to
    ``min_score`` for a 20-character token. Shorter tokens are not reported as ``random`` if they
    are numeric (contain no letters) or are already covered by a span of another kind.

    Offsets are zero-based code points with exclusive ends. Spans are ordered by start, then by kind
    as listed above; spans of the same kind never overlap. Null and empty texts have no spans. Rows
    are processed independently, and an existing ``spans`` column is replaced.
    """
    if min_chars < 2:
        raise ValueError("min_chars must be at least 2")

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, _ASSIGNMENT_PATTERN, 1)) >= _MIN_ASSIGNED_CHARS
        )

    def looks_random(token: Column) -> Column:
        threshold = greatest(lit(min_score), min_total_score / (length(token) - 1))
        return ~token.rlike(_NUMBER_PATTERN) & (model.score(token) > threshold)

    def find_all_spans(text: Column) -> Column:
        return concat(
            _find_match_spans(text, "assign", _ASSIGNMENT_PATTERN, has_long_value),
            _find_match_spans(text, "access", _ACCESS_KEY_PATTERN),
            _find_match_spans(text, "hex", _HEX_PATTERN),
            _find_match_spans(
                text, "random", f"[{_TOKEN_CHARACTERS}]{{{min_chars},}}", looks_random
            ),
        )

    def select_output_fields(span: Column) -> Column:
        return struct(*[span[field].alias(field) for field in ("kind", "start", "end")])

    spans = _bind_once(
        sort_array(_bind_once(text_or_empty(docs["text"]), find_all_spans)),
        _drop_covered_spans,
    )
    return docs.withColumn("spans", transform(spans, select_output_fields))


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = isnotnull,
) -> Column:
    """Return regex matches that satisfy ``predicate``, as structs that sort by start, then kind.

    Spark does not expose match offsets, so they are cumulative sums of gap and match lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        fields = struct(
            (end - length(match)).alias("start"),
            lit(SECRET_KINDS.index(kind)).alias("order"),
            end.alias("end"),
            lit(kind).alias("kind"),
        )
        return when(predicate(match), fields)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = _bind_once(
            lengths, lambda values: scan(values, lambda first: first, operator.add)
        )
        spans = F.filter(
            zip_with(matches, ends, build_span), lambda span: span.isNotNull()
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return _bind_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _drop_covered_spans(spans: Column) -> Column:
    """Drop short ``random`` spans contained in an earlier span. ``spans`` must be sorted."""

    def filter_spans(max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            is_short = (span["kind"] == "random") & (
                span["end"] - span["start"] < _LONG_TOKEN_CHARS
            )
            return ~is_short | (index == 0) | (get(max_ends, index - 1) < span["end"])

        return F.filter(spans, should_keep)

    max_ends = _bind_once(
        spans["end"], lambda ends: scan(ends, lambda first: first, greatest)
    )
    return when(size(spans) > 1, _bind_once(max_ends, filter_spans)).otherwise(spans)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return transform(array(value), func)[0]


def _bigram_indices(token: Column) -> Column:
    """Return ``128 * a + b`` for each character bigram ``(a, b)`` in an ASCII token."""

    def encode_bigrams(codes: Column) -> Column:
        count = size(codes) - 1
        left_codes = F.slice(codes, 1, count)
        right_codes = F.slice(codes, 2, count)
        return zip_with(
            left_codes, right_codes, lambda left, right: left * _ASCII_SIZE + right
        )

    return _bind_once(
        transform(split(token, ""), lambda character: F.ascii(character)),
        encode_bigrams,
    )


def _select_by_modulo(choices: Column, index: Column) -> Column:
    return choices[pmod(index, size(choices)).cast("int")]


def _build_identifier(words: Column) -> Column:
    """Join the words using a common naming convention, chosen by hash."""
    snake = array_join(words, "_")
    camel = replace(initcap(array_join(words, " ")), lit(" "))
    joined = [array_join(words, separator) for separator in ("", "-", "/")]
    return _select_by_modulo(array(snake, upper(snake), camel, *joined), F.hash(words))
