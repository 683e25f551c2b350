"""Encoding and decoding texts with a SentencePiece BPE model.

The ``sentencepiece`` package loads the model file and normalises texts. Token ids come from the
backtracking segmenter and match the package's output. Encoding and decoding each take one scan with no shuffle.
"""

import codecs
from array import array
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from keepline.llm.support.arrow import to_list_array, map_values, slices_by_size
from keepline.llm.support.frames import text_or_empty, with_struct_fields
from keepline.llm.tokens.backtracking import Segmenter
from keepline.llm.tokens.vocabulary import broadcast_file
from keepline.llm.tokens.word_cache import TEXT_BYTES_PER_CALL, WordCache
from keepline.sources.schemas import InputError

SPACE = "▁"
_ID_BATCH_SIZE = 2**16
_DECODE_ERROR_HANDLER = "keepline.replace_each_byte"

codecs.register_error(
    _DECODE_ERROR_HANDLER, lambda error: ("\N{REPLACEMENT CHARACTER}", error.start + 1)
)


class PieceCodec:
    """Encodes and decodes Arrow arrays with one SentencePiece model."""

    def __init__(self, model_file: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model_file)
        self._pieces = model.id_to_piece(list(range(len(model))))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        self._scores = {
            piece: model.get_score(token_id)
            for token_id, piece in enumerate(self._pieces)
            if not any(is_special(token_id) for is_special in special_checks)
        }
        self._packed_ids = {
            piece: array("I", [model.piece_to_id(piece)]).tobytes()
            for piece in self._scores
        }
        self._cache = WordCache(self._word_starts, self._encode_words)

    def require_supported(self) -> None:
        """Raise ``InputError`` if this codec cannot reproduce the model's token ids."""
        if not self._model.is_byte(self._model.piece_to_id("<0x00>")):
            raise InputError("the SentencePiece model must have byte fallback")
        sample_text = "".join(self._pieces[::16])
        if self.encode(pa.array([sample_text]))[0].as_py() != self._model.encode(
            sample_text
        ):
            raise InputError(
                "the SentencePiece model must be of the merge type (BPE), without user-defined symbols"
            )

    @cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(self._scores)

    @cached_property
    def _is_gap(self) -> np.ndarray:
        """Lookup table of splittable byte pairs: the second byte starts a character and no piece contains the pair."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        pairs = {pair for piece in self._scores for pair in pairwise(piece.encode())}
        is_boundary[tuple(zip(*pairs))] = False
        return is_boundary.ravel()

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._is_gap[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return is_start

    def _spelled(self, character: str) -> bytes:
        return array(
            "I",
            [self._model.piece_to_id(f"<0x{byte:02X}>") for byte in character.encode()],
        ).tobytes()

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        segment = self._segmenter.segment
        get_packed_id = self._packed_ids.get
        encoded = [
            b"".join(
                [
                    get_packed_id(piece) or self._spelled(piece)
                    for piece in segment(word)
                ]
            )
            for word in words.cast(pa.string()).to_pylist()
        ]
        return (
            np.frombuffer(b"".join(encoded), np.uint32),
            np.cumsum(list(map(len, encoded)), dtype=np.int64) // 4,
        )

    def encode(
        self, texts: pa.Array, add_start: bool = False, add_end: bool = False
    ) -> pa.Array:
        """Encode texts by splitting at boundaries no piece can span and segmenting each distinct part once."""
        normalised = pa.array(
            map(self._model.normalize, texts.to_pylist()), pa.string()
        )
        ids, counts = self._cache.encode(normalised)
        if add_start:
            ids = np.insert(ids, np.cumsum(counts) - counts, self._model.bos_id())
            counts = counts + 1
        if add_end:
            ids = np.insert(ids, np.cumsum(counts), self._model.eos_id())
            counts = counts + 1
        return to_list_array(ids.view(np.int32), counts)

    def _surface(self, token_id: int) -> bytes:
        if self._model.is_byte(token_id):
            return bytes.fromhex(self._pieces[token_id][3:5])
        if self._model.is_control(token_id) or self._model.is_unknown(token_id):
            return self._model.decode([token_id]).encode()
        return self._pieces[token_id].replace(SPACE, " ").encode()

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(map(self._surface, range(len(self._pieces))), pa.binary())

    @cached_property
    def _is_control(self) -> np.ndarray:
        return np.array(
            [self._model.is_control(token_id) for token_id in range(len(self._pieces))]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        return pa.concat_arrays(
            [
                self._decode(id_lists[part])
                for part in slices_by_size(id_lists, _ID_BATCH_SIZE)
            ]
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode the runs between control ids, which emit no text but end any incomplete UTF-8 sequence."""
        ids = id_lists.flatten().to_numpy()
        rows = pc.list_parent_indices(id_lists).to_numpy()
        non_control_indices = np.flatnonzero(~self._is_control[ids])
        ids = ids[non_control_indices]
        rows = rows[non_control_indices]
        starts = np.flatnonzero(
            (np.diff(non_control_indices, prepend=-2) > 1)
            | (np.diff(rows, prepend=-1) > 0)
        )
        runs = pc.binary_join(
            to_list_array(self._surfaces.take(ids), np.diff(starts, append=len(ids))),
            b"",
        )

        texts = [[] for _ in range(len(id_lists))]
        for row, first_id, run in zip(
            rows[starts].tolist(), ids[starts].tolist(), runs.to_pylist()
        ):
            if not texts[row] and not self._model.is_byte(first_id):
                # Strip the leading space that normalisation added to the text's first piece.
                run = (
                    self._model.decode([first_id]).encode()
                    + run[len(self._surface(first_id)) :]
                )
            texts[row].append(run.decode(errors=_DECODE_ERROR_HANDLER))
        return pa.array(map("".join, texts), pa.string())


@lru_cache(maxsize=1)
def _get_codec(model_file: bytes) -> PieceCodec:
    """Return one codec per Python worker, so that its word cache is reused across tasks."""
    return PieceCodec(model_file)


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    add_start: bool = False,
    add_end: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Add or replace ``ids``, the token ids of each whole ``text``, without sampling.

    With ``round_trip``, the same pass adds ``decoded`` as ``decode_pieces`` would, to show where the
    encoding is lossy. A null text is treated as empty and yields only the requested BOS and EOS
    ids. Rows are encoded independently, duplicates included, and no other column is read.
    """
    spark = documents.sparkSession
    model = broadcast_file(spark, model_path)
    _get_codec(model.value).require_supported()
    result_type = pa.struct(
        {"ids": pa.list_(pa.int32())} | ({"decoded": pa.string()} if round_trip else {})
    )

    def encode(texts: pa.Array) -> pa.Array:
        codec = _get_codec(model.value)
        ids = codec.encode(texts, add_start, add_end)
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)] if round_trip else [ids], result_type.names
        )

    return with_struct_fields(
        documents,
        map_values(spark, text_or_empty(), encode, result_type, TEXT_BYTES_PER_CALL),
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from each row's ``ids``.

    Null lists, null ids and control ids produce no text. Each invalid UTF-8 byte is replaced
    with U+FFFD. An out-of-vocabulary id fails the job.
    """
    spark = encoded.sparkSession
    model = broadcast_file(spark, model_path)

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        rows = np.repeat(
            np.arange(len(id_lists)),
            pc.list_value_length(id_lists).fill_null(0).to_numpy(),
        )
        sizes = np.bincount(
            rows[ids.is_valid().to_numpy(zero_copy_only=False)], minlength=len(id_lists)
        )
        return _get_codec(model.value).decode(to_list_array(ids.drop_null(), sizes))

    return encoded.withColumn(
        "decoded", map_values(spark, F.col("ids"), decode, pa.string())
    )
