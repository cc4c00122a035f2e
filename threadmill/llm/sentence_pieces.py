"""Encode texts to SentencePiece ids and decode ids back to texts. Each is a single scan with no shuffle.

Each task splits its texts into words with boundary markers, segments each distinct word once per batch slice, and
reuses the ids for every occurrence. The ids match the output of the SentencePiece library.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, size
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from threadmill.llm.batches import slice_batches
from threadmill.llm.columns import select_document_texts, select_exact
from threadmill.llm.piece_model import Segmenter, read_model

_SLICE_BYTES = 7 << 20


def _decode_batch(processor: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    flat_ids, offsets = ids.values.fill_null(-1).to_numpy(), ids.offsets.to_pylist()
    flat_ids = np.where(
        (flat_ids >= 0) & (flat_ids < processor.get_piece_size()),
        flat_ids,
        processor.unk_id(),
    )
    texts = [
        processor.decode(flat_ids[start:end].tolist()) or ""
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.array(texts, pa.string())


def encode_texts(
    documents: DataFrame, model_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id``, the token ``ids`` of the full text (without BOS or EOS), and ``n_tokens`` for each row.

    ``with_decoded`` adds the ``decoded`` text and a ``round_trip`` flag for whether it equals the original. The flag is
    false when the model's normaliser changes the text, for example on a literal U+2581. Null and empty texts have no
    ids. Segmentation ties are broken as in the SentencePiece library. ``doc_id`` is passed through, so rows with null
    ids and duplicate rows each produce an output row.
    """
    model = read_model(model_path)
    texts = select_document_texts(documents)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = None
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            segmenter = segmenter or Segmenter(model)
            result = {"doc_id": batch["doc_id"], "ids": segmenter.encode(batch["text"])}
            if with_decoded:
                result["decoded"] = _decode_batch(segmenter.processor, result["ids"])
                result["round_trip"] = pc.equal(result["decoded"], batch["text"])
            yield pa.record_batch(result)

    schema = StructType([texts.schema["doc_id"]]).add("ids", ArrayType(IntegerType()))
    if with_decoded:
        schema.add("decoded", "string").add("round_trip", "boolean")
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return texts.mapInArrow(encode, schema).select(
        "doc_id", "ids", n_tokens, *schema.names[2:]
    )


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` of each row and return ``doc_id`` and ``text``.

    A null or empty array decodes to an empty string. Null and out-of-vocabulary ids decode to the unknown piece, and
    byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    model = read_model(model_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        return (_decode_batch(processor, ids) for ids in batches)

    text = arrow_udf(decode, "string")(coalesce("ids", array()))
    return select_exact(encoded, "doc_id", "ids").select("doc_id", text.alias("text"))
