"""Sample distinct SentencePiece segmentations of each text, and decode them back to text.

Training on varied segmentations regularizes a model. Sampling without replacement avoids duplicate samples, and the
inclusion probabilities turn a sum over the sample into an unbiased estimate of the sum over all segmentations.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.annotation import MAX_BATCH_BYTES, annotate
from tillhouse.llm.arrays import (
    binary_array,
    combine_hashes,
    flatten,
    list_array,
    lengths_to_offsets,
    row_sums,
)
from tillhouse.llm.lattice import Lattice, PieceVocabulary, Segmentation

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_SEGMENTATION_TYPE = (
    "struct<ids: array<int>, log_probability: double, log_inclusion: double>"
)
_ENCODED_SCHEMA = f"segmentations array<{_SEGMENTATION_TYPE}>, round_trip boolean"
_DECODE_BATCH_ROWS = 256


def load_vocabulary(model_file: str | None = None) -> PieceVocabulary:
    """Load a SentencePiece model, defaulting to :data:`DEFAULT_MODEL` in the ``TOKENIZER_DIR`` directory.

    Unigram scores are log probabilities. BPE scores are integer merge ranks; since frequent pieces are merged first,
    they are converted to probabilities using Zipf's law. Only the calling process needs access to the file.
    """
    model = SentencePieceProcessor(
        model_file=model_file or str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL)
    )
    piece_bytes = [b""] * len(model)
    piece_to_id = {}
    fallback_ids = [model.unk_id()] * 256
    for piece_id in range(len(model)):
        if model.is_byte(piece_id):
            piece_bytes[piece_id] = bytes.fromhex(model.id_to_piece(piece_id)[3:5])
            fallback_ids[piece_bytes[piece_id][0]] = piece_id
        elif not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            piece_bytes[piece_id] = (
                model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            )
            piece_to_id[piece_bytes[piece_id]] = piece_id

    scores = np.array([model.get_score(piece_id) for piece_id in piece_to_id.values()])
    if (scores == scores.round()).all():
        frequencies = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(frequencies / frequencies.sum())
    log_probabilities = np.full(len(model), scores.min())
    log_probabilities[list(piece_to_id.values())] = scores
    return PieceVocabulary(
        piece_bytes,
        log_probabilities,
        piece_to_id,
        fallback_ids,
        model.normalize("a").startswith(_SPACE_MARK),
    )


def sample_segmentations(
    docs: DataFrame,
    vocab: PieceVocabulary,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    key: Column | str = "doc_id",
    portion_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Add sampled ``segmentations`` of each full text, and a ``round_trip`` flag set if all decode back to it exactly.

    Each row gets ``samples`` distinct segmentations in sampling order, or all of them if fewer exist. Each has
    ``ids``, ``log_probability`` and ``log_inclusion`` (its log inclusion probability). A smaller ``alpha`` flattens
    the distribution. Texts are not normalized. An out-of-vocabulary character falls back to its bytes, or to one
    unknown ID per byte if the model has no byte pieces.

    Randomness depends only on ``seed`` and the row's ``key``, even if null, so results are deterministic across
    retries, repartitioning and duplicate rows. A null or empty text has one segmentation with no IDs.
    ``portion_bytes`` is the amount of text per lattice, which uses about a hundred times as much memory; it never
    affects the result.
    """
    if samples < 1:
        raise ValueError("at least one sample is needed")

    def encode(texts, keys):
        data, offsets = flatten(texts)
        lattice = Lattice(vocab, data, offsets, alpha)
        seeds = keys.to_numpy().view(np.uint64)
        draws = [
            lattice.draw(combine_hashes(seeds, np.full(len(seeds), sample_idx)))
            for sample_idx in range(samples)
        ]
        rngs = map(np.random.default_rng, seeds.tolist())
        paths_by_text = [
            lattice.top_paths(text_idx, draws, rng) for text_idx, rng in enumerate(rngs)
        ]

        ids, *scores = zip(
            *(path for paths in paths_by_text for path in paths), strict=True
        )
        path_offsets = lengths_to_offsets(list(map(len, paths_by_text)))
        id_offsets = lengths_to_offsets(list(map(len, ids)))
        ids = np.concatenate(ids)
        original_texts = binary_array(data, offsets).take(
            np.repeat(np.arange(len(texts)), np.diff(path_offsets))
        )
        mismatches = np.asarray(
            binary_array(*vocab.spell(ids, id_offsets))
        ) != np.asarray(original_texts)
        records = pa.StructArray.from_arrays(
            [list_array(ids, id_offsets), *scores], Segmentation._fields
        )
        return {
            "segmentations": list_array(records, path_offsets),
            "round_trip": row_sums(mismatches, path_offsets) == 0,
        }

    return annotate(
        docs,
        encode,
        _ENCODED_SCHEMA,
        ["text", F.xxhash64(F.lit(seed), key)],
        portion_bytes,
    )


def decode_ids(ids: Column | str, vocab: PieceVocabulary) -> Column:
    """Decode an array of piece IDs to text, returning null for null input.

    Control symbols, null IDs and out-of-vocabulary IDs are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                rows = batch[start : start + _DECODE_BATCH_ROWS]
                flat_ids = rows.flatten().fill_null(-1).to_numpy()
                in_vocab = (flat_ids >= 0) & (flat_ids < len(vocab.lengths))
                lengths = row_sums(
                    in_vocab,
                    lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy()),
                )
                texts = binary_array(
                    *vocab.spell(flat_ids[in_vocab], lengths_to_offsets(lengths))
                )
                yield texts.take(
                    pa.array(np.arange(len(rows)), mask=np.asarray(rows.is_null()))
                )

    return F.make_valid_utf8(F.arrow_udf(decode, "binary")(ids).cast("string"))
