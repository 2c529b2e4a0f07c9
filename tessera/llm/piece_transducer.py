"""SentencePiece encoding and decoding as a shortest path through a weighted
finite-state transducer.

A vocabulary is compiled into three machines: the normaliser (a leading space,
spaces written as the mark U+2581), the pieces, and a fallback that spells
unknown characters in bytes.  Their composition with an input is a lattice of
pieces, and the encoding is its path of least total weight in the tropical
semiring, where weights add along a path and the minimum wins.

* In a unigram vocabulary a piece weighs its negative log probability.
* In a byte-pair vocabulary no sum of piece weights gives the merged result, so
  the machine's states also remember the last piece.  Two neighbouring pieces
  cost nothing if merging their joined text would leave exactly these two, and
  are infinitely dear otherwise.  Only the merged encoding has finite weight.
  The pair weights are compiled when a pair is first met.

No piece spans the start of a word, so a text's lattice falls apart into words;
their paths are kept and used again.

Vocabularies are read from a ``.model`` file on the session's machine and sent
to the tasks; they are never trained here.

Defined cases: a null text gives null ids; an empty text gives none; repeated
rows give equal ids; decoding gives back the text, except that the mark U+2581
itself comes back as a space; an empty table gives an empty result; further
columns are left as they are, but a column ``piece_ids`` is replaced.
"""

from __future__ import annotations

import gc
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from math import inf

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_text import free_unused
from tessera.llm.common import limit_arrow_batches
from tessera.sources.tables import read_table

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Paths of usual words and pair weights that a task keeps, about 70 MB in all.
KEPT_PATHS, KEPT_PAIRS = 200_000, 200_000
#: Characters that some vocabularies rewrite before they look for pieces.
REWRITTEN = "ﬁ Ａ①  é ｶﾞ "
SPELLING_SCORE = -1e6


@dataclass
class Vocabulary:
    """pieces: text to (id, score); spelled: the ids of the 256 byte pieces."""

    pieces: dict[str, tuple[int, float]]
    spelled: list[int]
    unknown: int
    merges: bool
    name: str = ""

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """From a model file, or the folder that holds MODEL_FILE (default: TOKENIZER_DIR)."""
        path = path or os.environ["TOKENIZER_DIR"]
        path = os.path.join(path, MODEL_FILE) if os.path.isdir(path) else path
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize(REWRITTEN) != MARK + REWRITTEN.replace(" ", MARK):
            raise ValueError(f"{path} rewrites characters or spaces, which the compiled normaliser does not")
        ids = range(model.get_piece_size())
        usual = [i for i in ids if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = [model.get_score(i) for i in usual]
        # Byte-pair scores are merge ranks: whole numbers, each one less than the last.
        return cls({model.id_to_piece(i): (i, s) for i, s in zip(usual, scores)}, [i for i in ids if model.is_byte(i)],
                   model.unk_id(), all(s == int(s) for s in scores), path)


@dataclass
class Transducer:
    vocabulary: Vocabulary
    pairs: dict[tuple[str, str], float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        pieces = self.vocabulary.pieces
        self.alphabet = {c for p in pieces for c in p}
        self.foreign = lambda word: not self.alphabet.issuperset(word)
        self.known_parts = lambda word: ["".join(g) for _, g in groupby(word, self.alphabet.__contains__)]
        # Arcs of the piece machine: every piece, and every single character,
        # spelled in bytes if it is no piece; and how long arcs can be by their first two characters.
        self.arcs = {p: np.array(ids, np.int32).tobytes() for p, ids in self._arc_ids()}
        self.reach: dict[str, int] = {}
        for p in self.arcs:
            self.reach[p[:2]] = max(len(p), self.reach.get(p[:2], 1))
        joined = {c for p in pieces if len(p) > 1 for c in p}
        # Characters that no longer piece contains stand alone, as do the words around them.
        alone = "".join(re.escape(chr(c)) for c in range(128) if chr(c) not in joined)
        self.words = re.compile(f"[{alone}]|{MARK}*[^{MARK}{alone}]+|{MARK}+" if alone else f"{MARK}*[^{MARK}]+|{MARK}+")
        self.paths: dict[str, bytes] = {}
        self.batch = _WordBatch(self) if self.vocabulary.merges else None

    def normalise(self, text: str) -> str:
        return MARK + text.replace(" ", MARK) if text else ""

    def merged(self, text: str) -> list[str]:
        """Characters joined by rank, best first and leftmost among equals."""
        parts, pieces = list(text), self.vocabulary.pieces
        while len(parts) > 1:
            ranks = [pieces.get(a + b, (0, -inf))[1] for a, b in zip(parts, parts[1:])]
            best = max(ranks)
            if best == -inf:
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def weight(self, last: str, piece: str) -> float:
        """Cost of ``piece`` after ``last`` ("" at the start of a word)."""
        if not self.vocabulary.merges:
            # Spelling in bytes must lose against every piece.
            return -self.vocabulary.pieces.get(piece, (0, SPELLING_SCORE))[1]
        if (known := self.pairs.get((last, piece))) is None:
            known = 0.0 if self.merged(last + piece) == [p for p in (last, piece) if p] else inf
            if len(self.pairs) < KEPT_PAIRS:
                self.pairs[last, piece] = known
        return known

    def shortest_path(self, word: str) -> list[str]:
        """Pieces of the least path; unknown characters appear as themselves."""
        if self.foreign(word):
            # Nothing spans a character that no piece contains.
            return [p for part in self.known_parts(word) for p in (self.shortest_path(part) if part[0] in self.alphabet else part)]
        return self._free_path(word) if self.vocabulary.merges else self._least_path(word)

    def _free_path(self, word: str) -> list[str]:
        """With weights of zero and infinity any complete path is the least:
        follow the longest arcs, and step back where none goes on.  Merging has
        one result for each beginning of a word, so a place is left for good."""
        arcs, pairs, reach, end = self.arcs, self.pairs, self.reach, len(word)
        path, last, at, dead = [], "", 0, set()
        size = reach.get(word[:2], 1)
        while at < end:
            while size:
                piece = word[at:at + size]
                if piece in arcs and at + size not in dead:
                    weight = pairs.get((last, piece))
                    if not (self.weight(last, piece) if weight is None else weight):
                        break
                size -= 1
            if size:
                path.append(piece)
                at += size
                size = min(reach.get(word[at:at + 2], 1), end - at)
            else:
                dead.add(at)
                size = len(path.pop())
                at -= size
                size -= 1
            last = path[-1] if path else ""
        return path

    def _least_path(self, word: str) -> list[str]:
        cost, last = [0.0] + [inf] * len(word), [""] * (len(word) + 1)
        for at in range(len(word)):
            for end in range(at + 1, min(at + self.reach.get(word[at:at + 2], 1), len(word)) + 1):
                piece = word[at:end]
                if piece in self.arcs and (total := cost[at] + self.weight(last[at], piece)) < cost[end]:
                    cost[end], last[end] = total, piece
        path, end = [], len(word)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def spell(self, character: str) -> list[int]:
        v = self.vocabulary
        return [v.spelled[b] for b in character.encode()] if v.spelled else [v.unknown]

    def _arc_ids(self) -> Iterator[tuple[str, list[int]]]:
        pieces = self.vocabulary.pieces
        yield from ((p, [i]) for p, (i, _) in pieces.items())
        yield from ((c, self.spell(c)) for c in self.alphabet if c not in pieces)

    def packed(self, word: str) -> bytes:
        """Ids of a word's path as packed 32-bit integers."""
        return b"".join([self.arcs.get(p) or np.array(self.spell(p), np.int32).tobytes() for p in self.shortest_path(word)])

    def encode(self, texts: list[str | None]) -> list[bytes | None]:
        """Packed ids of each text.  Words not met before are composed with the
        machine together."""
        split = [self.words.findall(self.normalise(t or "")) for t in texts]
        ids = [list(map(self.paths.get, words)) for words in split]
        new = list({w for words, known in zip(split, ids) if None in known for w, i in zip(words, known) if i is None})
        fresh = dict(zip(new, self.batch.packed(new) if self.batch else map(self.packed, new)))
        if len(self.paths) + len(fresh) > KEPT_PATHS:
            self.paths = {}
        self.paths.update((w, fresh[w]) for w in new[:KEPT_PATHS] if len(w) <= _WordBatch.LENGTH)
        return [None if t is None else b"".join([fresh[w] if i is None else i for w, i in zip(words, known)] if None in known else known)
                for t, words, known in zip(texts, split, ids)]


class _WordBatch:
    """The free paths of many words at once.

    All words advance together: from every place reached so far, the pieces
    that start there are followed character by character through a tree, and
    those that cost nothing after the last piece reach new places."""

    LETTERS, LENGTH, SLOTS = 256, 40, 1 << 20

    def __init__(self, transducer: Transducer):
        self.transducer, pieces = transducer, transducer.vocabulary.pieces
        often = [c for c, _ in Counter(c for p in pieces for c in p).most_common() if c in pieces][:self.LETTERS - 1]
        self.code = np.zeros(0x110000, np.uint8)
        self.code[[ord(c) for c in often]] = np.arange(1, len(often) + 1)
        usual, nodes = set(often), {"": 0}
        self.names = [""] + [p for p in pieces if usual.issuperset(p)]
        for p in self.names:
            for i in range(1, len(p) + 1):
                nodes.setdefault(p[:i], len(nodes))
        self.child = np.zeros((len(nodes), self.LETTERS), np.min_scalar_type(len(nodes)))
        for p, node in nodes.items():
            if p:
                self.child[nodes[p[:-1]], self.code[ord(p[-1])]] = node
        self.piece = np.zeros(len(nodes), np.int32)
        self.piece[[nodes[p] for p in self.names]] = np.arange(len(self.names))
        self.size = np.array([len(p) for p in self.names])
        self.id = np.array([0] + [pieces[p][0] for p in self.names[1:]], np.int32)
        # Pair weights met before: a pair's number and whether it is free.
        self.pair, self.free = np.full(self.SLOTS, -1), np.zeros(self.SLOTS, bool)

    def follows(self, last: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Which pieces cost nothing after the last ones."""
        pair = last.astype(np.int64) * len(self.names) + piece
        slot = (pair * 0x9E3779B1 >> 12) % self.SLOTS
        free = self.free[slot]
        unknown = np.flatnonzero(self.pair[slot] != pair)
        if len(unknown):
            missing, at = np.unique(pair[unknown], return_inverse=True)
            found = np.array([self.transducer.weight(self.names[p // len(self.names)], self.names[p % len(self.names)]) == 0
                              for p in missing.tolist()])
            free[unknown] = found[at]
            self.pair[slot[unknown]], self.free[slot[unknown]] = pair[unknown], free[unknown]
        return free

    def packed(self, words: list[str]) -> list[bytes]:
        length = np.array([len(w) for w in words], np.int64)
        code = self.code[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        ends = np.cumsum(length)
        strange = np.diff(np.append(0, np.append(0, np.cumsum(code == 0))[ends])) > 0
        out = [self.transducer.packed(words[i]) if odd else b"" for i, odd in enumerate((strange | (length > self.LENGTH)).tolist())]
        usual = np.flatnonzero(~strange & (length <= self.LENGTH))
        if not len(usual):
            return out
        length = length[usual]
        places = np.arange(length.max())
        letters = np.where(places < length[:, None], code[np.minimum((ends[usual] - length)[:, None] + places, len(code) - 1)], 0)
        last = np.full((len(usual), len(places) + 1), -1, np.int32)
        last[:, 0] = 0
        for at in places:
            row = np.flatnonzero(at < length)
            node = np.zeros(len(row), np.int32)
            for end in range(at + 1, len(places) + 1):
                node = self.child[node, letters[row, end - 1]]
                row, node = row[node > 0], node[node > 0]
                if not len(row):
                    break
                piece = self.piece[node]
                new = (piece > 0) & (last[row, end] < 0)
                to, piece = row[new], piece[new]
                free = self.follows(last[to, at], piece)
                last[to[free], end] = piece[free]
        # Read the paths from their ends; each word's ids then lie together at the right edge.
        ids, used = np.zeros(last.shape, np.int32), np.zeros(len(usual), np.int64)
        row, at = np.arange(len(usual)), length.copy()
        while len(row):
            piece = last[row, at[row]]
            used[row] += 1
            ids[row, -used[row]] = self.id[piece]
            at[row] -= self.size[piece]
            row = row[at[row] > 0]
        packed, width = ids.tobytes(), 4 * ids.shape[1]
        for i, (word, n) in enumerate(zip(usual.tolist(), used.tolist())):
            out[word] = packed[(i + 1) * width - 4 * n:(i + 1) * width]
        return out


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """array<int> of piece ids.  A task compiles its own transducer, which takes
    a fraction of a second, and frees it with all it has kept when it ends."""
    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = Transducer(vocabulary)
        for texts in batches:
            ids = machine.encode(texts.to_pylist())
            ends = np.cumsum([0] + [len(i or b"") // 4 for i in ids], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(i or b"" for i in ids), np.int32))
            yield pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array([i is None for i in ids], pa.bool_()))
            free_unused()
        del machine
        gc.collect()

    # Else Spark would encode anew for each use of the ids.
    return encode_texts.asNondeterministic()(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Texts of piece ids; control pieces and the leading space vanish."""
    @F.arrow_udf("string")
    def decode_ids(lists: pa.Array) -> pa.Array:
        size = 1 + max([i for i, _ in vocabulary.pieces.values()] + vocabulary.spelled + [vocabulary.unknown])
        surface = [b""] * size
        for piece, (i, _) in vocabulary.pieces.items():
            surface[i] = piece.replace(MARK, " ").encode()
        for b, i in enumerate(vocabulary.spelled):
            surface[i] = bytes([b])
        out = []
        for ids in lists:
            if ids.is_valid:
                text = b"".join([surface[i] for i in ids.values.to_numpy().tolist()]).decode("utf-8", "replace")
                out.append(text[1:] if text.startswith(" ") else text)
            else:
                out.append(None)
        return pa.array(out, pa.string())

    return decode_ids(ids)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """``docs`` with the column ``piece_ids``."""
    limit_arrow_batches(docs.sparkSession)
    return docs.withColumn("piece_ids", encode(F.col("text"), vocabulary or Vocabulary.read()))


def encode_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents, and whether decoding gives the text back."""
    vocabulary = Vocabulary.read()
    encoded = encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
                          decode(F.col("piece_ids"), vocabulary).eqNullSafe(F.translate("text", MARK, " ")).alias("restored"))
