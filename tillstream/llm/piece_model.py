"""Load a SentencePiece model and expose it as lookup tables for Spark jobs."""

import os
import sys
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
PIECE_SCHEMA = "piece string, id int, score float, joint int, tail_ends array<float>"
_DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# An out-of-vocabulary character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model without user-defined symbols."""

    processor: SentencePieceProcessor

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to the one in the ``TOKENIZER_DIR`` directory.

        Only the submitting machine needs the file.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL_FILE)
        return cls(SentencePieceProcessor(model_file=path))

    @cached_property
    def scores(self) -> dict[str, float]:
        """The score of each non-special piece, with whitespace markers replaced by spaces."""
        processor = self.processor
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = [
            i
            for i in range(processor.vocab_size())
            if not any(check(i) for check in special_checks)
        ]
        return {
            processor.id_to_piece(i).replace(SPACE, " "): processor.get_score(i)
            for i in regular_ids
        }

    @cached_property
    def merges(self) -> bool:
        """Whether this is a BPE model. Only unigram models support n-best encoding."""
        try:
            self.processor.nbest_encode("a", nbest_size=1)
        except RuntimeError:
            return True
        return False

    @property
    def unknown_score(self) -> float:
        """The score of an out-of-vocabulary character."""
        return min(self.scores.values()) - _UNKNOWN_PENALTY

    @property
    def byte_ids(self) -> list[int] | None:
        """The ids of the 256 byte pieces, or None if the model has no byte fallback."""
        ids = [self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return ids if self.processor.is_byte(ids[0]) else None

    def piece_rows(self) -> list[tuple]:
        """Return rows matching ``PIECE_SCHEMA``. The last two fields are null in unigram models."""
        rows = []
        for piece, score in self.scores.items():
            history = self._merge_history(piece) if self.merges else (None, None)
            if history:
                piece_id = self.processor.piece_to_id(piece.replace(" ", SPACE))
                rows.append((piece, piece_id, score, *history))
        return rows

    def surfaces(self) -> pa.Array:
        """Return the decoded bytes of every id, followed by their start-of-text variants."""
        processor = self.processor
        inner_surfaces = []
        initial_surfaces = []
        for i in range(processor.vocab_size()):
            piece = processor.id_to_piece(i).replace(SPACE, " ")
            decoded = (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(i)
                else processor.decode([i]).encode()
            )
            inner_surfaces.append(piece.encode() if piece in self.scores else decoded)
            initial_surfaces.append(decoded)
        return pa.array(inner_surfaces + initial_surfaces, pa.binary())

    def word_splitter(self) -> "WordSplitter":
        """Build the pre-tokenizer that tasks use to split texts into words."""
        bigrams = {
            pair
            for piece in self.scores
            for pair in zip(piece, piece[1:], strict=False)
        }
        code_points = np.array(
            [(ord(a), ord(b)) for a, b in bigrams], np.int64
        ).reshape(-1, 2)
        alphabet = np.unique(code_points)
        alphabet_indices = np.zeros(sys.maxunicode + 1, np.uint32)
        alphabet_indices[alphabet] = np.arange(1, len(alphabet) + 1)
        can_split = np.ones((len(alphabet) + 1,) * 2, bool)
        can_split[*alphabet_indices[code_points].T] = False
        return WordSplitter(
            self.processor, self._only_marks_spaces(), alphabet_indices, can_split
        )

    def _only_marks_spaces(self) -> bool:
        all_characters = "".join(
            chr(c) for c in range(sys.maxunicode + 1) if c not in _SURROGATES
        )
        probe = f"  {all_characters}  "
        return self.processor.normalize(probe) == SPACE + probe.replace(" ", SPACE)

    def _merge_history(self, piece: str) -> tuple[int | None, list[float]] | None:
        """Replay the BPE merges that build a piece, returning None if the piece is unreachable.

        Return the split position of the final merge and, for each suffix length, the score of the
        merge that consumes that suffix: infinity if it never forms a single symbol, and negative
        infinity for the whole piece.
        """
        suffix_scores = [np.inf] * (len(piece) - 1) + [-np.inf]
        symbols = list(piece)
        split_position = None
        previous_score = np.inf
        while len(symbols) > 1:
            merged_pairs = enumerate(
                a + b for a, b in zip(symbols, symbols[1:], strict=False)
            )
            candidates = [
                (self.scores[symbol], -index)
                for index, symbol in merged_pairs
                if symbol in self.scores
            ]
            if not candidates:
                return None
            score, index = max(candidates)[0], -max(candidates)[1]
            if score > previous_score:
                raise ValueError(
                    f"the piece {piece!r} outranks a piece that it is made of"
                )
            if index == len(symbols) - 2:
                suffix_scores[len(symbols[-1]) - 1] = score
            split_position = len(symbols[0])
            previous_score = score
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return split_position, suffix_scores


@dataclass(frozen=True)
class WordSplitter:
    """Splits normalised text between characters that are never adjacent in any piece.

    No piece can span such a boundary, so words can be encoded independently. This also splits
    digits, punctuation and scripts without spaces, which keeps the distinct words few and short.
    """

    processor: SentencePieceProcessor
    only_marks_spaces: bool
    letters: np.ndarray
    parted: np.ndarray

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into words."""
        normalised = self._normalised(texts.to_pylist())
        joined = "".join(normalised)
        text_starts = np.cumsum([0, *map(len, normalised)])
        alphabet_indices = self.letters.take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        )
        is_boundary = np.ones(len(joined) + 1, bool)
        is_boundary[1:-1] = self.parted.take(
            alphabet_indices[:-1] * len(self.parted) + alphabet_indices[1:]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)

        utf8_bytes = joined.encode() + b"\0"
        character_starts = np.flatnonzero(
            np.frombuffer(utf8_bytes, np.uint8) & 0xC0 != 0x80
        )
        offsets = pa.py_buffer(character_starts[boundaries].astype(np.int32))
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, offsets, pa.py_buffer(utf8_bytes)
        )
        return pa.ListArray.from_arrays(np.searchsorted(boundaries, text_starts), words)

    def _normalised(self, texts: list[str]) -> list[str]:
        if self.only_marks_spaces:
            return [text and " " + text.replace(SPACE, " ") for text in texts]
        return [self.processor.normalize(text).replace(SPACE, " ") for text in texts]
