"""Token ids for batches of texts, from a vocabulary file of the ``tokenizers`` library."""

from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from candlehouse.llm.arrays import flatten_bytes

_WORDS_PER_CALL = 512


class TokenEncoder:
    """Encodes whole texts without adding special tokens. It carries its vocabulary along.

    Set ``by_word`` for a tokenizer that splits at white space and drops it. Each distinct word is
    then encoded once and remembered, up to about ``most_words`` of them, which gives the same ids
    several times faster. A tokenizer that visibly minds white space is refused.
    """

    def __init__(
        self, path: str, *, by_word: bool = False, most_words: int = 1_000_000
    ) -> None:
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._most_words = most_words
        self._known: dict[str, bytes] = {}
        greatest = max(self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if greatest < 2**16 else "<u4")
        if by_word:
            sample = " Two words,\tthen it's\n\n3  more. "
            expected = self._ids(sample).astype(self.id_type).tobytes()
            # No word holds a newline, so as a token of its own it can separate many in one call.
            self._tokenizer.add_special_tokens(["\n"])
            if self.encode(pa.array([sample])) != [expected]:
                raise ValueError(f"{path} can't be applied word by word")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, packed as ``id_type``. A null text has none."""
        texts = texts.fill_null("")
        if not self._by_word:
            return [
                self._ids(text).astype(self.id_type).tobytes()
                for text in texts.to_pylist()
            ]
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = self._recall(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        data, offsets = flatten_bytes(
            pa.array(distinct, pa.large_binary()).take(words.indices)
        )
        return _pieces(data, offsets[split.offsets.to_numpy()])

    def _recall(self, words: list[str]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        if len(self._known) > self._most_words:
            # Common words turn up early, so the latest ones are the least likely to come again.
            for _ in range(len(self._known) - self._most_words * 3 // 4):
                self._known.popitem()
        unknown = [place for place, ids in enumerate(encoded) if ids is None]
        for places in batched(unknown, _WORDS_PER_CALL):
            ids = self._ids("\n".join(["", *(words[place] for place in places), ""]))
            separators = np.flatnonzero(ids == ids[0])
            packed = np.delete(ids, separators).astype(self.id_type)
            for place, piece in zip(
                places, _pieces(packed, separators - range(len(separators)))
            ):
                encoded[place] = self._known[words[place]] = piece
        return encoded

    def _ids(self, text: str) -> np.ndarray:
        """One text per batch, since a task has only one core. The fast call tracks no offsets."""
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)


def _pieces(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    data = values.tobytes()
    bounds = (offsets * values.itemsize).tolist()
    return [data[start:end] for start, end in zip(bounds, bounds[1:])]
