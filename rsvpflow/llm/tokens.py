"""Token ids of whole texts, from a tokenizer file of the tokenizers library."""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.common import tidy
from rsvpflow.llm.files import located
from rsvpflow.session import new_run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Punctuation that is cut off the words before it, unless the tokenizer has a special token with it.
CLOSING = ".,;:!?)\"'"
# White space beyond ASCII, as the numbers that its bytes in UTF-8 spell.
_WIDE_BLANKS = [int.from_bytes(c.encode(), "big") for c in map(chr, range(128, 0x3001)) if c.isspace()]

#: Characters encoded together.
STRETCH = 1 << 20

#: One text in so many is read to find the common units, and at most so many units are handed to all workers.
SAMPLED, COMMON = 32, 300_000


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def stretches(texts: Sequence[str | None], size: int = STRETCH) -> Iterator[slice]:
    """Deal ``texts`` into runs that end once they hold ``size`` characters."""
    start = held = 0
    for i, t in enumerate(texts, 1):
        held += len(t or "")
        if held >= size or i == len(texts):
            yield slice(start, i)
            start, held = i, 0


def split_units(texts: Sequence[str], closing: str = CLOSING) -> tuple[pa.Array, np.ndarray]:
    """Cut texts where byte-level tokenizers never join: before white space and before ``closing`` after a letter.

    Returns the units of all texts in one array, and how many of them there
    are up to the end of each text.
    """
    data = [t.encode("utf-8", "replace") for t in texts]
    ends = np.cumsum([len(x) for x in data], dtype=np.int64)
    joined = b"".join(data)
    codes = np.frombuffer(joined, np.uint8)
    # Bit 1: white space, and what it may be cut from; bit 2: the same for closing punctuation.
    here, before = np.zeros(256, np.uint8), np.ones(256, np.uint8)
    blanks, letters = [9, 10, 11, 12, 13, 32], [*range(65, 91), *range(97, 123)]
    here[blanks], here[list(closing.encode())] = 1, 2
    before[blanks], before[letters] = 0, 3
    cut = np.zeros(len(codes) + 1, bool)
    cut[1:-1] = here[codes[1:]] & before[codes[:-1]]
    wide = np.flatnonzero(cut[1:-1] & (codes[:-1] > 127)) + 1
    last = codes[wide - 3].astype(np.int64) << 16 | codes[wide - 2].astype(np.int64) << 8 | codes[wide - 1]
    cut[wide[np.isin(last, _WIDE_BLANKS) | np.isin(last & 0xFFFF, _WIDE_BLANKS)]] = False
    cut[0] = True
    cut[ends] = True
    at = np.flatnonzero(cut)
    units = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(joined))
    return units, np.searchsorted(at, ends)


class Encoder:
    """Encodes texts unit by unit and remembers the units, as most words of a corpus recur.

    Only for byte-level tokenizers that split at white space and add no
    leading space.  ``remember`` bounds the units kept in memory; beyond it
    the half learned last is forgotten, as frequent words are met early.
    """

    def __init__(self, path: str, remember: int = 800_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        size = max(vocabulary.values()) + 1
        self.dtype, self.remember = np.dtype("<u4" if size > 1 << 16 else "<u2"), remember
        # A token is spelled with one character for each of its bytes.
        self.bytes_of = np.zeros(size, np.int64)
        self.bytes_of[list(vocabulary.values())] = [len(x) for x in vocabulary]
        special = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.closing = "".join(c for c in CLOSING if c not in special)
        self.known: dict[str, bytes] = {}

    def learn(self, units: list[str], together: int = 1000) -> list[bytes]:
        """Encode and remember new units; those that begin with a space are encoded many at a time."""
        joined, alone = [], []
        for u in units:
            (joined if u[0] in " \n" and not u[-1].isspace() else alone).append(u)
        texts = ["".join(joined[i : i + together]) for i in range(0, len(joined), together)] + alone
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(x.ids for x in found), self.dtype)
        # All ids in a row spell all units in a row, so the bytes up to its end tell a unit's last id.
        ends = np.cumsum(pc.binary_length(pa.array(joined + alone, pa.large_string())).to_numpy())
        cuts = np.searchsorted(np.cumsum(self.bytes_of[ids]), ends) + 1
        offsets = np.append(0, cuts * self.dtype.itemsize)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        each = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(units), buffers)
        self.known.update(zip(joined + alone, each.to_numpy(zero_copy_only=False).tolist()))
        return [self.known[u] for u in units]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text, in ``dtype``; none are added, and a special token spelled out in a text is one id."""
        units, ends = split_units(texts, self.closing)
        if not len(units):
            return [b""] * len(texts)
        units = units.dictionary_encode()
        distinct = units.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.remember:
            self.known = dict(islice(self.known.items(), self.remember // 2))
        found = list(map(self.known.get, distinct))
        new = [i for i, x in enumerate(found) if x is None]
        for i, x in zip(new, self.learn([distinct[i] for i in new])):
            found[i] = x
        _, offsets, ids = pa.array(found, pa.large_binary()).take(units.indices).buffers()
        cuts = np.frombuffer(offsets, np.int64)[ends].tolist()
        return [ids[start:end].to_pybytes() for start, end in zip([0, *cuts], cuts)]


def common_units(docs: DataFrame, path: str, text: str = "text") -> str:
    """Encode the common units of ``docs`` once and return the folder that holds them, for ``encoder``.

    They save every worker from learning the same words anew.  They are taken
    from a sample, as they change only how long encoding takes: units that
    aren't among them are encoded as they come.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for part in stretches(b["text"]):
                found = split_units(b["text"].iloc[part])[0].value_counts()
                yield pd.DataFrame({"unit": found.field("values").to_pandas(), "n": found.field("counts").to_pandas()})

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = Encoder(path)
        for b in batches:
            yield b.assign(ids=enc.learn(list(b["unit"])))

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    some = docs.select(F.col(text).alias("text")).where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0))
    counts = some.mapInPandas(tidy(counted), "unit string, n long").groupBy("unit").agg(F.sum("n").alias("n"))
    common = counts.where("n > 1").orderBy(F.desc("n"), "unit").limit(COMMON)
    folder = new_run_folder(docs.sparkSession, "common-units")
    common.select("unit").mapInPandas(tidy(encoded), "unit string, ids binary").write.parquet(folder)
    return folder


def forget_encoders() -> None:
    """Drop this process's encoders, for tasks of other kinds that need the memory."""
    sys.modules.pop("_rsvpflow_encoders", None)


def encoder(path: str, common: str | None = None) -> Encoder:
    """This process's encoder for ``path``; it outlives the task, so later tasks find its units known.

    ``common`` is a folder of ``common_units``, which a new encoder starts with.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
    home = sys.modules.setdefault("_rsvpflow_encoders", types.ModuleType("_rsvpflow_encoders"))
    if path not in vars(home):
        setattr(home, path, enc := Encoder(path))
        if common:
            store, folder = located(common)
            for info in store.get_file_info(pyarrow.fs.FileSelector(folder)):
                if info.base_name.endswith(".parquet"):
                    with store.open_input_file(info.path) as source:
                        rows = pq.read_table(source)
                    enc.known.update(zip(rows["unit"].to_pylist(), rows["ids"].to_pylist()))
    return vars(home)[path]
