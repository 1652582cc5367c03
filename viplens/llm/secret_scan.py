"""Secret scans over a trigram inverted index.

The trigrams that every match of a rule must hold are derived from its regular
expression, as alternatives of trigrams to be found together. For each batch of
texts an inverted index lists the texts with each such trigram; intersecting
these lists leaves the texts in which the rule is then searched. A rule that
can match without any fixed trigram is searched in all texts.
"""

import re
from dataclasses import dataclass
from functools import reduce
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viplens.llm.frames import in_batches


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose `group` is shorter than `least` are dropped."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self):
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=12,
        group=2,
        any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("slack", r"xox[abprs]-[0-9A-Za-z-]{10,}"),
    Rule("web_token", r"eyJ[0-9A-Za-z_-]{10,}\.eyJ[0-9A-Za-z_-]{10,}"),
)


def trigram_query(rule: Rule) -> set:
    """Alternative sets of lower-case trigrams, one of which every match holds in full.

    An empty set among them means that a match may have no fixed trigram.
    """

    def walk(parts, states: set) -> set:
        # A state is the trigrams met so far and the fixed text just before this place.
        for op, arg in parts:
            if op is sre.LITERAL:
                grown = {(met, (run + chr(arg).lower())[-3:]) for met, run in states}
                states = {(met | {run} if len(run) == 3 else met, run) for met, run in grown}
            elif op is sre.SUBPATTERN:
                states = walk(arg[3], states)
            elif op is sre.BRANCH:
                states = set().union(*(walk(branch, states) for branch in arg[1]))
            elif op is sre.MAX_REPEAT and arg[:2] == (0, 1):
                states = states | walk(arg[2], states)
            elif op is sre.MAX_REPEAT and arg[0] > 0:
                states = {(met, "") for met, _ in walk(arg[2], states)}
            elif op is not sre.AT:
                states = {(met, "") for met, _ in states}
        return states

    return {met for met, _ in walk(sre_parser.parse(rule.pattern), {(frozenset(), "")})}


def index_texts(texts: pa.Array, trigrams: list) -> dict:
    """Inverted index of a batch: for each of the trigrams, the rows whose text holds it."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    number = np.zeros(1 << 24, np.uint8 if len(trigrams) < 255 else np.uint32)
    for i, t in enumerate(trigrams, 1):
        number[int.from_bytes(t.encode(), "big")] = i
    postings, piece = [], 1 << 20
    for at in range(0, len(data), piece):
        b = fold[data[at : at + piece + 2]].astype(np.uint32)
        found = number[(b[:-2] << 16) | (b[1:-1] << 8) | b[2:]]
        place = np.flatnonzero(found)
        row = np.searchsorted(ends - ends[0], place + at, "right") - 1
        inside = place + at + 3 <= (ends - ends[0])[row + 1]
        postings.append(np.stack([found[place], row])[:, inside])
    pairs = np.unique(np.concatenate(postings, 1), axis=1) if postings else np.zeros((2, 0), int)
    return {t: pairs[1, pairs[0] == i] for i, t in enumerate(trigrams, 1)}


def find_secrets(docs: DataFrame, rules=RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets in every text: key, secrets (array of start, kind, end).

    Places count characters, end exclusive. For each rule, in order, matches
    are the leftmost that do not overlap. They are sorted by start, then by
    the order of the rules. Null and empty texts have none.
    """

    def scanned(batches):
        queries = [trigram_query(rule) for rule in rules]
        trigrams = sorted(set().union(*(all_ for query in queries for all_ in query)))
        patterns = [rule.compiled() for rule in rules]
        for batch in batches:
            texts = batch.column(1)
            index = index_texts(texts, trigrams)
            texts, found = texts.to_pylist(), [[] for _ in range(batch.num_rows)]
            for order, (rule, query) in enumerate(zip(rules, queries, strict=True)):
                if frozenset() in query:
                    rows = range(len(texts))
                else:
                    rows = set().union(
                        *(reduce(np.intersect1d, [index[t] for t in all_]).tolist() for all_ in query)
                    )
                for row in rows:
                    for m in patterns[order].finditer(texts[row] or ""):
                        if len(m[rule.group]) >= rule.least:
                            found[row].append((m.start(), order, m.end()))
            spans = [[{"start": a, "kind": rules[k].kind, "end": b} for a, k, b in sorted(f)] for f in found]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
            yield pa.record_batch([batch.column(0), pa.array(spans, kind)], names=[key, "secrets"])

    kind = docs.schema[key].dataType.simpleString()
    found = "array<struct<start: int, kind: string, end: int>>"
    return in_batches(docs.select(key, text), scanned, f"`{key}` {kind}, secrets {found}")
