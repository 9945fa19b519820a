"""Encode text as SentencePiece token ids and decode ids back to text."""

from __future__ import annotations

from functools import partial
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import DataFrame

from junctura.llm.corpus import select_texts
from junctura.llm.kernels import viterbi
from junctura.llm.vocabularies import read_vocabulary


def _broadcast_model(df: DataFrame, model_path: str | Path) -> Broadcast:
    model = read_vocabulary(model_path)
    viterbi.SentencePieceCodec(
        model
    )  # Fail fast on an unsupported model, before any task starts.
    return df.sparkSession.sparkContext.broadcast({"model": model})


def encode(docs: DataFrame, model_path: str | Path, verify: bool = False) -> DataFrame:
    """Tokenize each document into ``doc_id``, ``n_tokens`` and ``ids``, with no BOS/EOS tokens and no shuffle.

    A streaming Viterbi search buffers only the characters where a piece may still start, and emits ids as soon as
    the paths to all of them share a boundary. ``verify`` decodes the ids and adds ``round_trip``, which is false
    where the encoding is lossy, e.g. when the model does not distinguish a space from U+2581.

    Null and empty texts produce no ids; see ``junctura.llm`` for other input edge cases. Ties are broken by the
    leftmost merge or, for unigram paths, by the longest final piece.
    """
    schema = "doc_id bigint, n_tokens bigint, ids array<int>" + (
        ", round_trip boolean" if verify else ""
    )
    return select_texts(docs).mapInArrow(
        partial(viterbi.encode_texts, _broadcast_model(docs, model_path), verify),
        schema,
    )


def decode(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``, preserving duplicate rows.

    Null or empty lists and control ids produce no text. Null and out-of-vocabulary ids decode as the unknown
    piece, and each invalid UTF-8 byte as U+FFFD.
    """
    token_ids = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(ids AS array<bigint>) AS ids"
    )
    return token_ids.mapInArrow(
        partial(viterbi.decode_ids, _broadcast_model(token_ids, model_path)),
        "doc_id bigint, text string",
    )
