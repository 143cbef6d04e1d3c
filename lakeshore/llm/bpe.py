"""Byte-level BPE as an automaton: encoding by table lookups, decoding by arc labels.

The automaton reads tokens and accepts exactly the token sequences that BPE produces.
It starts with one state and an arc for each byte, which accepts every byte sequence,
and each merge ``u v -> w``, in order of priority, adds one gadget: the arcs labelled
``u`` are led to a copy of their target that lacks the ``v`` arc, and wherever a ``u``
arc leaves a state, a ``w`` arc now leaves it too, to where ``v`` led.  Afterwards no
path spells ``u v`` where the merge applies.

All arcs with one label end in one state, so a state is kept as the token that leads to
it.  A copy differs from its original in one missing arc, so a state is stored as its
missing arcs with the merge that removed each, on top of the state it was copied from.
Whether an arc exists follows from these tables and is looked up from then on.

Every byte string has exactly one accepted path, and so has each of its prefixes.  The
encoder walks it with the longest label first and steps back from dead ends, visiting
no position twice.  Decoding concatenates the bytes on the arcs.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from lakeshore.llm.units import UnitMemo

#: White space as Unicode defines it; regular expression engines differ at the edges.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level BPE splits text before merging.
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
                       rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def byte_letters() -> dict[str, int]:
    """The letters that vocabulary files write for bytes: printable Latin-1 characters
    stand for themselves, the other bytes for the code points from 256 on, in order."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters = {chr(b): b for b in plain}
    return letters | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}


class BpeAutomaton:
    """Built from the JSON text of a byte-level BPE vocabulary file."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        letters, ids = byte_letters(), model["model"]["vocab"]
        special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        size = max([*ids.values(), *special.values()]) + 1
        self.labels = [b""] * size
        for token, i in ids.items():
            if token not in special:
                self.labels[i] = bytes(letters[c] for c in token)
        for token, i in special.items():
            self.labels[i] = token.encode()
        self.names = [str(i) for i in range(size)]
        self.special = special
        self._split = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.left, self.right, self.made = [-1] * size, [-1] * size, [-1] * size
        self.missing: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        self.starts = {self.labels[i]: i for token, i in ids.items() if len(token) == 1}
        for k, merge in enumerate(model["model"]["merges"]):
            u, v = merge if isinstance(merge, list) else merge.split(" ")
            self._gadget(k, ids[u], ids[v], ids[u + v])
        self.longest = max(map(len, self.starts))
        self.memo = UnitMemo(self._plain, 300_000)

    def _gadget(self, k: int, u: int, v: int, w: int) -> None:
        if self.made[w] >= 0:
            raise ValueError(f"two merges make token {w}")
        reached = self._leads(u, v, k - 1)
        self.missing[u, v] = k
        self.left[w], self.right[w], self.made[w] = u, v, k
        if reached:
            self.starts[self.labels[w]] = w

    def _leads(self, state: int, label: int, merge: int) -> bool:
        """Whether the state that ``state`` leads to has an arc ``label`` after ``merge``."""
        while True:
            at, until = state, merge
            while at >= 0:
                if self.missing.get((at, label), merge + 1) <= until:
                    return False
                until = min(until, self.made[at] - 1)
                at = self.right[at]
            if self.left[label] < 0:
                return True
            # An arc made by a merge needed the arc of its left half at that time.
            merge = min(merge, self.made[label])
            label = self.left[label]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The labels of the one accepted path that spells ``piece``."""
        whole = self.starts.get(piece)
        if whole is not None:
            return [whole]
        starts, arcs, end = self.starts, self.arcs, len(piece)
        path, ends, dead = [], [0], set()
        length = min(self.longest, end)
        while ends[-1] < end:
            at = ends[-1]
            while length:
                stop = at + length
                token = starts.get(piece[at:stop])
                if token is not None and stop not in dead:
                    if not path:
                        break
                    arc = (path[-1], token)
                    open_ = arcs.get(arc)
                    if open_ is None:
                        open_ = arcs[arc] = self._leads(*arc, len(self.missing))
                    if open_:
                        break
                length -= 1
            if length:
                path.append(token)
                ends.append(stop)
                length = min(self.longest, end - stop)
            else:
                dead.add(at)
                path.pop()
                length = at - ends[-2] - 1
                ends.pop()
        return path

    def _plain(self, text: str) -> bytes:
        out: list[int] = []
        for piece in PIECES.findall(text):
            out += self.encode_piece(piece.encode())
        if len(self.arcs) > 300_000:
            self.arcs.clear()
        return np.array(out, "<u4").tobytes()

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special tokens written in it get their own ids."""
        if self._split is None or not self._split.search(text):
            return np.frombuffer(self.memo.text(text) if text else b"", "<u4").tolist()
        out: list[int] = []
        for part in self._split.split(text):
            out += [self.special[part]] if part in self.special else np.frombuffer(self._plain(part), "<u4").tolist()
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


_BUILT: dict[str, BpeAutomaton] = {}


def automaton(vocabulary: str) -> BpeAutomaton:
    """The automaton of a vocabulary, built once in each Python process."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _BUILT:
        _BUILT[key] = BpeAutomaton(vocabulary)
    return _BUILT[key]


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; by default ``byte_bpe_50k.json`` in the folder that
    the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def bpe_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of ``docs``
    (``doc_id, text``): its token ids, joined by commas, and the text decoded from them.
    A null text counts as empty, which has no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = automaton(shared.value)
        for batch in filter(len, batches):
            rows = []
            for text in batch["text"]:
                ids = bpe.encode(text or "")
                rows.append((len(ids), hashlib.sha256(",".join(map(bpe.names.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].tolist())
            yield out

    # Ids travel as text: pandas would turn longs with nulls into floats.
    return docs.selectExpr("cast(doc_id as string) doc_id", "text") \
        .mapInPandas(digest, "doc_id string, n_tokens long, ids_sha256 string, decoded_sha256 string") \
        .selectExpr("cast(doc_id as long) doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids`` (array of int) for every row of ``docs``, ready for training."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = automaton(shared.value)
        for batch in filter(len, batches):
            for start in range(0, len(batch), 500):  # ids take more room than texts
                part = batch[start:start + 500]
                yield pd.DataFrame({"doc_id": part["doc_id"].tolist(),
                                    "ids": [np.array(bpe.encode(t or ""), np.int32) for t in part["text"]]})

    return docs.selectExpr("cast(doc_id as string) doc_id", "text") \
        .mapInPandas(encode, "doc_id string, ids array<int>").selectExpr("cast(doc_id as long) doc_id", "ids")
