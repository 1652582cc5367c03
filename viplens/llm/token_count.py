"""Token counts by heap-and-linked-list byte-pair merging.

A text's symbols form a linked list and its adjacent pairs a heap by merge
rank. The lowest-ranked pair is merged until no pair is in the vocabulary. The
count is the number of first symbols less the merges; no token ids are made.
"""

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viplens.llm.frames import in_batches

# Words whose counts a worker remembers, some 150 MB; a full memory starts anew.
REMEMBERED_WORDS = 1_000_000

# The vocabulary's mark for a blank.
BLANK = "▁"


def merged_symbols(text: str, rank: dict) -> list:
    """The symbols left of a text after merging: `rank` maps each mergeable text to its rank."""
    symbols, end = list(text), len(text)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    pairs = map(str.__add__, symbols, symbols[1:])
    heap = [(rank[pair], i, pair) for i, pair in enumerate(pairs) if pair in rank]
    heapify(heap)
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if j == end or not symbols[i] or symbols[i] + symbols[j] != pair:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = pair, ""
        after[i] = k = after[j]
        if k < end:
            before[k] = i
            if (new := pair + symbols[k]) in rank:
                heappush(heap, (rank[new], i, new))
        h = before[i]
        if h >= 0 and (new := symbols[h] + pair) in rank:
            heappush(heap, (rank[new], h, new))
    return [s for s in symbols if s]


def segments(pieces):
    """A function that cuts a text where no piece of the vocabulary can join the two sides.

    In most vocabularies blanks only lead a piece and letters never adjoin
    other signs; texts are cut where that holds, so that counts can be
    remembered by word. If blanks occur elsewhere, texts are not cut at all.
    """
    if any(re.search(f"[^{BLANK}]{BLANK}", p) for p in pieces):
        return lambda text: [text] if text else []
    letters = "".join(sorted({c for p in pieces for c in p if c.isalpha()}))
    letter, sign = f"[{letters}]", f"[^{letters}{BLANK}]"
    if not letters or any(re.search(f"{letter}{sign}|{sign}{letter}", p) for p in pieces):
        return re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+").findall
    return re.compile(f"{BLANK}*{letter}+|{BLANK}*{sign}+|{BLANK}+").findall


class PieceCounts(dict):
    """Tokens of each word under a SentencePiece BPE model, counted when first asked for."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        plain = [
            i
            for i in range(self.model.get_piece_size())
            if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))
        ]
        self.rank = {self.model.id_to_piece(i): -self.model.get_score(i) for i in plain}
        self.segments = segments(self.rank)

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        left = merged_symbols(word, self.rank)
        # A character outside the vocabulary becomes a token for each byte.
        self[word] = n = sum(1 if s in self.rank else len(s.encode()) for s in left)
        return n

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, self.segments(self.model.normalize(text))))


@lru_cache(maxsize=1)
def piece_counts(model: bytes) -> PieceCounts:
    """The counts that this worker has made so far, for later tasks as well."""
    return PieceCounts(model)


def count_tokens(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every text under a SentencePiece BPE model: key, n_bytes (UTF-8), n_tokens.

    Whole texts are counted, without begin, end or other added tokens; strings
    that look like special tokens are ordinary text. Null and empty texts have
    no bytes and no tokens. The driver reads the model file and sends it to the
    tasks.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def counted(batches):
        counts = piece_counts(model)
        for batch in batches:
            n = [counts.count(t) if t else 0 for t in batch.column(2).to_pylist()]
            yield pa.record_batch(
                [*batch.columns[:2], pa.array(n, pa.int64())], names=[key, "n_bytes", "n_tokens"]
            )

    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")
    kind = docs.schema[key].dataType.simpleString()
    return in_batches(
        docs.select(key, n_bytes, text), counted, f"`{key}` {kind}, n_bytes long, n_tokens long"
    )
