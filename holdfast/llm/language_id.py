"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed greedily into the longest phrases that occur in a language's reference text. The phrase count, times
the bits needed to encode a position in that reference, estimates the cross-entropy. The language with the lowest
estimate is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.corpus import valid_text_sql
from holdfast.llm.memory import releasing_memory
from holdfast.llm.suffix_automaton import MAX_REFERENCE_BYTES, PADDING, SuffixAutomaton
from holdfast.llm.words import size_bounded_slices, lengths_to_offsets
from holdfast.sources.scratch import checkpoint_small_table

UNDETERMINED = "und"
PREDICTION_SCHEMA = (
    "lang_pred string, score double, phrase_bytes double, has_letter boolean"
)

REFERENCE_BYTES = 1 << 17
EXCERPT_BYTES = 256
# Parsing is vectorised over blocks of this length, so that one long text does not stall a batch.
BLOCK_BYTES = 256
# A margin of this many bits doubles the odds of a language. One phrase costs about 17 bits.
BITS_PER_DOUBLING = 6.0

# ASCII digits, punctuation and control characters say little about the language, so they are mapped to spaces.
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    @classmethod
    def fit(
        cls, labelled: DataFrame, reference_bytes: int = REFERENCE_BYTES
    ) -> "LanguageModel":
        """Train on the `text` of rows with a non-null `lang`.

        Every language is included, so model size grows with the number of languages but not with the corpus: each
        reference is about `reference_bytes` of distinct excerpts, sampled by hash from the language's full texts.
        The result is independent of row order and duplicate texts.
        """
        if not EXCERPT_BYTES <= reference_bytes <= MAX_REFERENCE_BYTES:
            raise ValueError(
                f"A reference must have from {EXCERPT_BYTES} to {MAX_REFERENCE_BYTES} bytes"
            )
        texts = labelled.filter("lang IS NOT NULL AND text != ''")
        texts = texts.selectExpr(
            "string(lang) AS lang", f"binary({valid_text_sql('text')}) AS bytes"
        )
        starts = texts.selectExpr(
            "*", f"explode(sequence(1, length(bytes), {EXCERPT_BYTES})) AS start"
        )
        excerpts = starts.selectExpr(
            "lang", f"substring(bytes, start, {EXCERPT_BYTES}) AS excerpt"
        )
        hashed = excerpts.withColumn("draw", F.xxhash64("excerpt"))
        buckets = hashed.groupBy(
            "lang",
            F.pmod("draw", F.lit(reference_bytes // EXCERPT_BYTES)).alias("slot"),
        )
        sampled = checkpoint_small_table(
            buckets.agg(
                F.min_by("excerpt", "draw").alias("excerpt"),
                F.count("*").alias("offered"),
            )
        )

        references = sampled.repartition(
            labelled.sparkSession.sparkContext.defaultParallelism, "lang"
        )
        automata_df = references.groupBy("lang").applyInArrow(
            _build_automaton_table, "lang string, slots binary, length bigint"
        )
        rows = sorted(automata_df.filter("length > 0").collect())
        return cls(
            {
                lang: SuffixAutomaton(np.frombuffer(slots, np.int32), length)
                for lang, slots, length in rows
            }
        )

    def prediction(self, spark: SparkSession, text_column: str = "text") -> Column:
        """Return a `PREDICTION_SCHEMA` struct column for `text_column`. See `identify_languages` for the fields."""
        broadcast_automata = spark.sparkContext.broadcast(
            {lang: (a.slots, a.reference_bytes) for lang, a in self.automata.items()}
        )

        @F.arrow_udf(PREDICTION_SCHEMA)
        @releasing_memory
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = LanguageModel(
                {
                    lang: SuffixAutomaton(*args)
                    for lang, args in broadcast_automata.value.items()
                }
            )
            for texts in batches:
                yield pa.concat_arrays(
                    [
                        model.predict(texts[chunk])
                        for chunk in size_bounded_slices(texts)
                    ]
                )

        return predict(F.expr(valid_text_sql(text_column)))

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of each text. The array must not contain nulls."""
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels, scores, phrase_bytes = np.full(
            len(texts), UNDETERMINED, object
        ), *np.zeros((2, len(texts)))
        if self.automata and has_letter.any():
            normalised = normalise_texts(texts.filter(has_letter))
            phrase_counts = self._count_phrases(normalised)
            bits = phrase_counts * [
                automaton.bits_per_phrase for automaton in self.automata.values()
            ]
            best = bits.argmin(axis=1)
            labels[has_letter] = np.array(list(self.automata), object)[best]
            scores[has_letter] = 1 / np.exp2(
                (bits.min(axis=1, keepdims=True) - bits) / BITS_PER_DOUBLING
            ).sum(axis=1)
            phrase_bytes[has_letter] = [
                len(text) for text in normalised
            ] / phrase_counts[np.arange(len(best)), best]
        columns = [pa.array(labels, pa.string()), scores, phrase_bytes, has_letter]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "phrase_bytes", "has_letter"]
        )

    def _count_phrases(self, texts: list[bytes]) -> np.ndarray:
        """Return a text-by-language matrix of phrase counts. Every text must be non-empty."""
        padded = [
            text + bytes([PADDING]) * (-len(text) % BLOCK_BYTES) for text in texts
        ]
        blocks = (
            np.frombuffer(b"".join(padded), np.uint8).reshape(-1, BLOCK_BYTES).T.copy()
        )
        block_offsets = lengths_to_offsets(
            np.array([len(text) // BLOCK_BYTES for text in padded])
        )[:-1]
        return np.column_stack(
            [
                np.add.reduceat(a.count_phrases(blocks), block_offsets)
                for a in self.automata.values()
            ]
        )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row's full `text`. No other column affects the prediction.

    Returns one row per input row, including duplicates: `doc_id`; `lang_pred`; `score`, the predicted language's
    normalised odds; `phrase_bytes`, its mean match length, which is near 1 for text unlike any known language; and
    `has_letter`. Ties are broken by language name. If the text is null or has no letters, or the model has no
    languages, `lang_pred` is `und` and both metrics are 0.
    """
    predicted = documents.select(
        "doc_id", model.prediction(documents.sparkSession).alias("prediction")
    )
    return predicted.select("doc_id", "prediction.*")


def filter_identified_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    min_phrase_bytes: float = 2.0,
) -> DataFrame:
    """Return the rows, unchanged, whose text is confidently identified as one of the model's languages.

    Drops texts that have no letters or fall below `min_score` or `min_phrase_bytes`.
    If the model has no languages, only the letter check is applied.
    """
    prediction = model.prediction(documents.sparkSession)
    if not model.automata:
        return documents.filter(prediction.has_letter)
    return documents.filter(
        (prediction.score >= min_score) & (prediction.phrase_bytes >= min_phrase_bytes)
    )


def normalise_texts(texts: pa.Array) -> list[bytes]:
    """Reduce each text to lowercase words, separated and surrounded by single spaces."""
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [
        b" ".join([b"", *text.translate(LETTERS_ONLY).split(), b""]) for text in lowered
    ]


def _build_automaton_table(excerpts: pa.Table) -> pa.Table:
    decoded = [
        excerpt.decode(errors="ignore")
        for excerpt in excerpts.sort_by("slot")["excerpt"].to_pylist()
    ]
    # Normalised text never contains a newline, so a phrase cannot span two excerpts.
    automaton = SuffixAutomaton.of(
        b"\n".join(text for text in normalise_texts(pa.array(decoded)) if text.strip())
    )
    columns = {
        "slots": [automaton.slots.tobytes()],
        "length": [automaton.reference_bytes],
    }
    return pa.table({"lang": excerpts["lang"][:1], **columns})
