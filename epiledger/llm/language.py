"""Language identification using multinomial naive Bayes over hashed character n-grams.

Each task counts n-grams per language and Spark aggregates the counts. The log-probability matrix,
whose size does not depend on the corpus, is broadcast. Each batch of texts is then scored by
multiplying its sparse n-gram count matrix by that matrix. Neither step shuffles any text.

The posterior only ranks the known languages, and is close to 1 for any long text. To detect unknown
scripts, the model also reports the fraction of a text's letters known to the predicted language.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_schema

from epiledger.llm.batches import slice_by_bytes
from epiledger.llm.corpus import text_or_empty

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3

# Limit on languages times hash buckets, which caps the broadcast at 64 MiB.
MAX_MODEL_CELLS = 2**23
MAX_LANGUAGES = 2**13

# A letter is known to a language if it makes up at least this fraction of the language's n-grams.
MIN_KNOWN_LETTER_FREQUENCY = 1e-6

_PREDICTION_COLUMN_TYPES = {
    "lang_pred": "string",
    "score": "double",
    "familiar_letters": "double",
}
_END, _SPACE = 0, ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NGRAM_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language names, their log priors, and a row of n-gram log-probabilities for each."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: Broadcast
    bucket_bits: int

    def predict(self, text: Column) -> Column:
        """Return a struct with the most likely language, ``lang_pred``, and two metrics in [0, 1].

        ``score`` is the posterior probability, and ``familiar_letters`` is the fraction of the
        text's letters known to that language. Ties go to the name that sorts first. The result is
        ``und`` and zeros if the text is null or has no letters, or if the model has no languages.
        """

        @arrow_udf(from_arrow_schema(pa.schema(_PREDICTION_COLUMN_TYPES)))
        def predict_language(texts: pa.Array) -> pa.Array:
            chunks = [
                self._classify(texts[rows].to_pylist())
                for rows in slice_by_bytes(texts)
            ]
            return pa.concat_arrays(chunks)

        return predict_language(text_or_empty(text))

    def _classify(self, texts: list[str]) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores, known_ratios = np.zeros((2, len(texts)))
        if self.languages:
            code_points = _normalize_to_code_points(texts)
            log_joint = np.repeat(self.log_priors[:, None], len(texts), axis=1)
            for rows, row_offsets, buckets in _iter_sparse_ngram_counts(
                code_points, self.bucket_bits
            ):
                for totals, weights in zip(log_joint, self.log_likelihoods.value):
                    totals[rows] += np.add.reduceat(weights.take(buckets), row_offsets)
            has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
            known_ratios = (
                self._familiar_letters(code_points, log_joint.argmax(axis=0))
                * has_letters
            )
            log_joint = log_joint[:, has_letters]
            labels[has_letters] = np.array(self.languages, object)[
                log_joint.argmax(axis=0)
            ]
            scores[has_letters] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
        columns = [
            pa.array(labels, pa.string()),
            pa.array(scores),
            pa.array(known_ratios),
        ]
        return pa.StructArray.from_arrays(columns, list(_PREDICTION_COLUMN_TYPES))

    def _familiar_letters(
        self, code_points: np.ndarray, language_ids: np.ndarray
    ) -> np.ndarray:
        """Return the fraction of each text's letters that are known to its given language."""
        text_ids = np.cumsum(code_points == _END, dtype=np.int32)[code_points > _SPACE]
        buckets = (code_points[code_points > _SPACE] * _HASH_MULTIPLIER) >> (
            32 - self.bucket_bits
        )
        weights = self.log_likelihoods.value[language_ids[text_ids], buckets]
        known_text_ids = text_ids[
            (weights >= np.log(MIN_KNOWN_LETTER_FREQUENCY)) & (weights < 0)
        ]
        n_known, n_letters = (
            np.bincount(ids, minlength=len(language_ids))
            for ids in (known_text_ids, text_ids)
        )
        return n_known / np.maximum(n_letters, 1)


def fit_language_model(
    training_df: DataFrame, bucket_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``, including duplicate rows.

    Uses ``2 ** bucket_bits`` hash buckets, or fewer if the model would otherwise exceed
    ``MAX_MODEL_CELLS``. If there are no labelled rows, the model has no languages.
    """
    training_df = training_df.select(
        col("lang").cast("string"), text_or_empty(col("text")).alias("text")
    ).dropna(subset="lang")
    doc_counts = dict(
        training_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it does not name languages"
        )
    languages = sorted(doc_counts)
    bits = min(
        bucket_bits, (MAX_MODEL_CELLS // max(len(languages), 1)).bit_length() - 1
    )

    cells = (
        training_df.mapInArrow(
            lambda batches: _count_ngrams(batches, languages, bits),
            "row int, bucket int, n long",
        )
        .groupBy("row", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**bits + 1))
    counts[cells["row"].to_numpy(), cells["bucket"].to_numpy()] = cells["n"].to_numpy()
    # N-grams unseen in training keep a weight of 0, so they do not favour any language.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    weights = np.zeros_like(counts)
    weights[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))

    class_counts = np.array([doc_counts[language] for language in languages], float)
    broadcast_weights = training_df.sparkSession.sparkContext.broadcast(weights)
    return LanguageModel(
        languages, np.log(class_counts / class_counts.sum()), broadcast_weights, bits
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``familiar_letters``, based on each row's full ``text``.

    Existing columns with these names are replaced. See ``LanguageModel.predict`` for edge cases.
    """
    prediction = model.predict(docs["text"])
    return docs.withColumns(
        {name: prediction[name] for name in _PREDICTION_COLUMN_TYPES}
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_known_ratio: float = 0.5,
) -> DataFrame:
    """Keep rows whose text contains a letter and has a language score of at least ``min_score``.

    The fraction of letters known to the predicted language must be at least ``min_known_ratio``.
    If the model has no languages, every text containing a letter is kept. Rows are not modified.
    """
    if not model.languages:
        return docs.where(text_or_empty(docs["text"]).rlike(r"\p{L}"))
    prediction = model.predict(docs["text"])
    return docs.where(
        (prediction.lang_pred != UNDETERMINED)
        & (prediction.score >= min_score)
        & (prediction.familiar_letters >= min_known_ratio)
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str], bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram counts as the non-zero cells of a language-by-bucket matrix."""
    counts = defaultdict(lambda: np.zeros(2**bits + 1, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            totals = counts[languages.index(language.as_py())]
            for rows in slice_by_bytes(texts):
                for _, _, buckets in _iter_sparse_ngram_counts(
                    _normalize_to_code_points(texts[rows].to_pylist()), bits
                ):
                    totals += np.bincount(buckets, minlength=len(totals))
    for row, totals in counts.items():
        buckets = np.flatnonzero(totals[:-1]).astype(np.int32)
        yield pa.record_batch(
            {"row": np.full_like(buckets, row), "bucket": buckets, "n": totals[buckets]}
        )


def _iter_sparse_ngram_counts(
    code_points: np.ndarray, bits: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield sparse matrices of bounded size that sum to the n-gram counts of the normalized texts.

    Each is in compressed sparse row (CSR) form: the slice of texts it covers, their row offsets,
    and the bucket of each entry. N-grams that cross a text boundary go to the sentinel bucket
    ``2**bits``.
    """
    text_ends = np.flatnonzero(code_points == _END) + 1
    padded = np.pad(code_points, (0, MAX_NGRAM_LENGTH))
    for start in range(0, len(code_points), _NGRAM_BATCH_SIZE):
        end = min(start + _NGRAM_BATCH_SIZE, len(code_points))
        first_row, last_row = np.searchsorted(text_ends, [start, end - 1], side="right")
        row_offsets = np.append(0, text_ends[first_row:last_row] - start)
        hashes = np.zeros(end - start, np.uint32)
        crosses_boundary = np.zeros(end - start, bool)
        for shift in range(MAX_NGRAM_LENGTH):
            shifted = padded[start + shift : end + shift]
            hashes = (hashes ^ shifted) * _HASH_MULTIPLIER
            crosses_boundary |= shifted == _END
            buckets = (hashes >> (32 - bits)).astype(np.intp)
            buckets[crosses_boundary] = 2**bits
            yield slice(first_row, last_row + 1), row_offsets, buckets


def _normalize_to_code_points(texts: list[str]) -> np.ndarray:
    """Encode texts as code points of lower-case, single-spaced words, ending each text in ``_END``."""
    padded_texts = [f" {text}  " for text in texts]
    raw = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    char_counts = np.bincount(raw)
    translation_table = np.full(len(char_counts), _SPACE, np.uint32)
    for character in map(chr, np.flatnonzero(char_counts)):
        if unicodedata.category(character)[0] in "LM":
            translation_table[ord(character)] = ord(character.lower()[0])
    code_points = translation_table.take(raw)
    code_points[np.cumsum([len(text) for text in padded_texts]) - 1] = _END
    non_space = code_points != _SPACE
    return code_points[non_space | np.roll(non_space, 1)]
