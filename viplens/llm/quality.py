"""Quality classifier: perplexity under a Kneser-Ney model of trusted text.

An interpolated modified Kneser-Ney model of words and word pairs is trained on
trusted texts. Words it does not know cost what their characters cost under a
small model of four-character sequences. A text is kept if its perplexity, and
that of its characters alone, lie in the ranges that nearly all trusted texts
of its language have.

Word counts grow with the trusted text, so they stay in Spark, and so does the
model made from them. Its entries are differences: a known pair costs so much
more or less than its words do alone. A text's cost is therefore a plain sum
over all entries it meets. The model lies in files of bounded size, sorted by
the code of the entry. A task reads its texts once, some megabytes at a time,
and looks their words up in one file after another.
"""

import re
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viplens.llm.frames import in_batches, remove_folder, small_side
from viplens.llm.shingles import MIX, pieces, scramble, words_in
from viplens.session import checkpoint_root, settled

ORDER = 4

# Kinds of characters. Letters a to z have one each, and capital letters,
# digits and white space one each; other signs and the bytes of non-ASCII
# characters share the rest by likeness.
SYMBOLS = 48


def _symbols() -> np.ndarray:
    kind = np.full(256, 36, np.int32)  # brackets and rare signs
    kind[97:123] = np.arange(1, 27)
    kind[65:91], kind[48:58] = 27, 28
    kind[[9, 11, 12, 13, 32]], kind[10] = 29, 30
    for symbol, signs in ((31, b"."), (32, b","), (33, b"'\"-"), (34, b":;"), (35, b"!?"), (0, b"|")):
        kind[list(signs)] = symbol
    kind[128:192] = 40 + np.arange(64) // 8  # bytes that go on a character
    kind[192:224], kind[224:240], kind[240:] = 37, 38, 39  # bytes that begin one
    return kind


SYMBOL = _symbols()

# A code for each byte of a word: capitals differ from small letters, and white
# space ends a word.
WORD_BYTES = scramble(np.arange(1, 257, dtype=np.uint64))
WORD_BYTES[[9, 10, 11, 12, 13, 32]] = 0

# Words are told apart by 40 bits, which take less room in a shuffle than 64. Of
# a billion words, one in a thousand then shares its code with another.
WORD_BITS = np.uint64((1 << 40) - 1)

# In place of the word before: what a word itself costs, and what leaving its known pairs does.
ITSELF, AFTER = np.uint64(1 << 41), np.uint64(1 << 42)

# Entries in a file of the model, of which a task holds one at a time: some 12 MB.
SHARD_ENTRIES = 1_000_000

# Bytes of texts whose words a task looks up together, each time in the whole model.
LOOKUP_BYTES = 8 << 20

# One of so many trusted texts is kept from the model, to find the usual range.
RANGE_SHARE = 4

# Characters of average trusted text that each text's perplexity starts from,
# so that a few odd characters do not condemn a short text.
PRIOR = 100

# Shares of the trusted texts of a language that lie below and above its range.
OUTSIDE = 0.001

# By this factor the range is then widened at both ends, for clean texts unlike
# the trusted ones at hand.
MARGIN = 1.05


def sequences(data: np.ndarray) -> np.ndarray:
    """The code of the four-character sequence that begins at each byte but the last three."""
    kind = SYMBOL[data]
    code = np.zeros(max(len(kind) - ORDER + 1, 0), np.int32)
    for i in range(ORDER):
        code = code * SYMBOLS + kind[i : i + len(code)]
    return code


def count_sequences(texts: DataFrame) -> np.ndarray:
    """How often each sequence occurs in the column `text`, as an array of ORDER dimensions."""

    def counted(batches):
        counts = np.zeros(SYMBOLS**ORDER, np.int64)
        for batch in batches:
            for data, cuts in pieces(batch.column(0)):
                code, inside = sequences(data), np.zeros(len(data) + 1, np.int32)
                last = np.maximum(cuts[1:] - ORDER + 1, cuts[:-1])
                np.add.at(inside, cuts[:-1], 1)
                np.add.at(inside, last, -1)
                found, times = np.unique(code[np.cumsum(inside)[: len(code)] > 0], return_counts=True)
                counts[found] += times
        found = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(found), pa.array(counts[found])], names=["sequence", "times"])

    partial = in_batches(texts.select("text"), counted, "sequence long, times long")
    total = partial.groupBy("sequence").agg(F.sum("times").alias("times")).toPandas()
    counts = np.zeros(SYMBOLS**ORDER, np.int64)
    counts[total["sequence"]] = total["times"]
    return counts.reshape([SYMBOLS] * ORDER)


def discounts(once: int, twice: int, thrice: int, four: int) -> list:
    """What to take off counts of 0, 1, 2 and more, from how many things were seen once to four times."""
    once, twice, thrice, four = (max(n, 1) for n in (once, twice, thrice, four))
    share = once / (once + 2 * twice)
    found = [0, 1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four / thrice]
    return [float(min(max(d, 0), most)) for most, d in enumerate(found)]


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """The probability of each last symbol after those before it, from counts of sequences.

    Lower orders count the different symbols before a sequence. Discounts for
    sequences seen once, twice and more often follow from how many there are.
    """
    if not counts.ndim:
        return np.float64(1 / SYMBOLS)
    lower = kneser_ney(np.count_nonzero(counts, axis=0) if counts.ndim > 1 else np.array(0))
    off = discounts(*(int((counts == n).sum()) for n in (1, 2, 3, 4)))
    chance = np.array(off)[np.minimum(counts, 3).astype(np.int8)]  # the discounts, at first
    np.minimum(chance, counts, out=chance)
    total = counts.sum(-1, keepdims=True)
    freed = np.where(total > 0, chance.sum(-1, keepdims=True), 1)
    np.subtract(counts, chance, out=chance)
    chance += freed * lower
    chance /= np.maximum(total, 1)
    return chance


def placed_words(texts: pa.Array):
    """Yield what `words_in` does, with the word before each (0 at the start of a text) and each word's text."""
    for data, cuts, words, start, end in words_in(texts, WORD_BYTES):
        words, of = words & WORD_BITS, np.searchsorted(cuts, start, "right") - 1
        before = np.append(np.uint64(0), words[:-1])[: len(words)]
        before[np.append(True, of[1:] != of[:-1])[: len(words)]] = 0
        yield data, cuts, words, start, end, before, of


def pair_codes(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash of 63 bits for each pair of words."""
    return (scramble(before * MIX[1] + words) >> np.uint64(1)).view(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """Words and repeated pairs of words in the column `text`: word, before, times, contexts.

    A row without `before` counts the word itself, and in `contexts` the
    different words before it. Pairs seen only once are left out.
    """

    def counted(batches):
        for batch in batches:
            for _, _, words, _, _, before, _ in placed_words(batch.column(0)):
                _, at, times = np.unique(pair_codes(before, words), return_index=True, return_counts=True)
                yield pa.record_batch(
                    [words[at].view(np.int64), before[at].view(np.int64), times.astype(np.int32)],
                    names=["word", "before", "times"],
                )

    partial = in_batches(texts.select("text"), counted, "word long, before long, times int")
    pairs = partial.groupBy("word", "before").agg(F.sum("times").alias("times"))
    itself = F.struct(F.lit(None).cast("long").alias("before"), F.lit(1).alias("contexts"))
    pair = F.struct("before", F.lit(0).alias("contexts"))
    both = F.when(F.col("times") > 1, F.array(itself, pair)).otherwise(F.array(itself))
    return (
        pairs.select("word", "times", F.explode(both).alias("as"))
        .groupBy("word", "as.before")
        .agg(F.sum("times").alias("times"), F.sum("as.contexts").alias("contexts"))
    )


def less(count: Column, off: list) -> Column:
    """A count with its discount taken off."""
    return count - F.when(count == 1, off[1]).when(count == 2, off[2]).otherwise(off[3])


def word_model(texts: DataFrame) -> tuple:
    """The entries of the word model, and the bits that any unknown word costs besides its characters.

    Entries have the columns word, before, cost and after, in bits. Without
    `before`, `cost` is that of the word, and `after` that of leaving the known
    pairs at the next word. With it, `cost` is what the pair costs more than
    the two say. Words seen once count as unknown.
    """
    counts = settled(count_words(texts))
    word, times, contexts = F.col("before").isNull(), F.col("times"), F.col("contexts")
    seen = lambda of, n: F.count_if(of == n)
    sums = counts.agg(
        F.sum(F.when(word, contexts)),
        F.count_if(~word),
        *(seen(F.when(word, contexts), n) for n in (1, 2, 3, 4)),
        *(seen(F.when(~word, times), n) for n in (2, 3, 4)),
    ).first()
    total = sums[0] or 0
    off_word, off_pair = discounts(*sums[2:6]), discounts(total - sums[1], *sums[6:])
    chance = less(contexts, off_word) / F.lit(float(max(total, 1)))
    words = counts.where(word & (times > 1)).select("word", times.alias("all"), chance.alias("chance"))
    words = settled(words.where("chance > 0"))
    unknown = max(1 - (words.agg(F.sum("chance")).first()[0] or 0), 1 / (total + 2))

    kept = F.sum(less(times, off_pair)).alias("kept")
    left = counts.where(~word).groupBy("before").agg(kept).withColumnRenamed("before", "word")
    free = F.greatest(1 - F.coalesce("kept", F.lit(0.0)) / F.col("all"), 1 / (F.col("all") + 1))
    words = settled(words.join(left, "word", "left").select("word", "all", "chance", free.alias("free")))
    # How much likelier a pair is than its words alone: 1 + gain / chance of the word.
    gain = (less(times, off_pair) / (F.col("all") * F.col("free"))).cast("float").alias("gain")
    first = words.select(F.col("word").alias("before"), "all", "free")
    pairs = counts.where(~word).select("word", "before", "times").join(first, "before").select("word", "before", gain)
    pairs = pairs.join(words.select("word", F.col("chance").cast("float").alias("chance")), "word")
    bits = lambda p: (-F.log2(p)).cast("float")
    none = F.lit(None).cast("long").alias("before")
    entries = words.select("word", none, bits(F.col("chance")).alias("cost"), bits(F.col("free")).alias("after")).union(
        pairs.select("word", "before", bits(1 + F.col("gain") / F.col("chance")), F.lit(0.0).cast("float"))
    )
    return settled(entries), float(-np.log2(unknown))


def store_model(entries: DataFrame, shard_entries: int, folder: str) -> tuple:
    """Write the entries to files of about `shard_entries`, sorted by code; returns their addresses by number.

    So many first bits of a code as the second value says are the number of its file. A file without entries
    has no address.
    """
    bits = max(-(-entries.count() // shard_entries) - 1, 0).bit_length()

    def coded(batches):
        for batch in batches:
            word, before, cost, after = (batch.column(c) for c in ("word", "before", "cost", "after"))
            itself = before.is_null().to_numpy(zero_copy_only=False)
            word, before = (c.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64) for c in (word, before))
            codes = [pair_codes(np.where(itself, ITSELF, before), word), pair_codes(AFTER, word[itself])]
            codes = np.concatenate(codes)
            costs = np.append(cost.to_numpy(), after.to_numpy()[itself])
            yield pa.record_batch([codes >> (63 - bits), codes, costs], names=["shard", "code", "cost"])

    rows = in_batches(entries, coded, "shard long, code long, cost float").repartition(1 << bits, "shard")
    rows.sortWithinPartitions("shard", "code").write.partitionBy("shard").parquet(folder)
    files = entries.sparkSession.read.parquet(folder).inputFiles() if entries.head(1) else []
    return {int(re.search(r"/shard=(\d+)/[^/]*$", file)[1]): file for file in files}, bits


def look_up(files: dict, bits: int, codes: np.ndarray) -> np.ndarray:
    """The cost of each code in the stored model; NaN for those it does not know."""
    order = np.argsort(codes)
    codes, costs = codes[order], np.full(len(codes), np.nan, np.float32)
    ends = np.searchsorted(codes, np.arange(1, 1 << bits, dtype=np.int64) << (63 - bits))
    for shard, (first, last) in enumerate(zip([0, *ends], [*ends, len(codes)], strict=True)):
        if shard in files and first < last:
            system, path = FileSystem.from_uri(files[shard])
            known = pq.read_table(path, filesystem=system, columns=["code", "cost"], partitioning=None, use_threads=False)
            known, cost = (known[c].to_numpy() for c in ("code", "cost"))
            place = np.minimum(np.searchsorted(known, codes[first:last]), len(known) - 1)
            costs[first:last] = np.where(known[place] == codes[first:last], cost[place], np.nan)
    found = np.empty_like(costs)
    found[order] = costs
    return found


def text_costs(texts: pa.Array, letters: np.ndarray, unknown: float, files: dict, bits: int) -> tuple:
    """For each text the bits that its characters cost, what its words change in that, and its bytes."""
    words, pairs, own, of, sums, sizes = ([] for _ in range(6))
    rows = 0
    for data, cuts, codes, start, end, before, text in placed_words(texts):
        each = np.zeros(len(data) + 1)
        each[ORDER - 1 : len(data)] = letters[sequences(data)]
        for i in range(ORDER - 1):  # the first characters of a text have no sequence of their own
            each[np.minimum(cuts[:-1] + i, len(data))] = 0
        total = np.append(0, np.cumsum(each))
        words.append(codes)
        pairs.append(pair_codes(before, codes))
        own.append(total[end] - total[start])
        of.append((text + rows).astype(np.int32))
        sums.append(total[cuts[1:]] - total[cuts[:-1]])
        sizes.append(np.diff(cuts))
        rows += len(cuts) - 1
    if not rows:
        return np.zeros(0), np.zeros(0), np.zeros(0, np.int64)
    words, pairs, own, of = map(np.concatenate, (words, pairs, own, of))
    different, word = np.unique(words, return_inverse=True)
    word, pairs = word.astype(np.int32), [pair_codes(ITSELF, different), pair_codes(AFTER, different), pairs]
    found = look_up(files, bits, np.concatenate(pairs))
    itself, after, pair = np.split(found, [len(different), 2 * len(different)])
    change, cost = np.full(len(word), unknown), itself[word]
    known = np.flatnonzero(~np.isnan(cost))  # a known word costs its own bits instead of its characters'
    change[known] += cost[known] - unknown - own[known]
    follows = np.flatnonzero(of[1:] == of[:-1])
    change[follows + 1] += np.nan_to_num(after)[word[follows]]
    change += np.nan_to_num(pair)
    return np.concatenate(sums), np.bincount(of, change, rows), np.concatenate(sizes)


def text_bits(docs: DataFrame, trusted: DataFrame, shard_entries: int = SHARD_ENTRIES) -> DataFrame:
    """The costs of `text_costs` for the column `text` of `docs`, by a model of the same column of `trusted`.

    The text gives way to the columns letters, change and bytes.
    """
    spark = docs.sparkSession
    letters = -np.log2(np.maximum(kneser_ney(count_sequences(trusted)), 1e-12)).astype(np.float32).ravel()
    letters, (entries, unknown) = spark.sparkContext.broadcast(letters), word_model(trusted)
    names = [c for c in docs.columns if c != "text"]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names)
    folder = f"{checkpoint_root(spark)}/word-model-{uuid4().hex}"
    try:
        files, bits = store_model(entries, shard_entries, folder)

        def costs(batches):
            for batch in batches:
                found = text_costs(batch.column("text"), letters.value, unknown, files, bits)
                columns = [*map(batch.column, names), *map(pa.array, found)]
                yield pa.record_batch(columns, names=[*names, "letters", "change", "bytes"])

        schema += ", letters double, change double, bytes long"
        return settled(in_batches(docs, costs, schema, LOOKUP_BYTES))
    finally:
        remove_folder(spark, folder)


def judge_quality(
    docs: DataFrame,
    trusted: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    shard_entries: int = SHARD_ENTRIES,
) -> DataFrame:
    """Whether each text reads like trusted text: key, language, perplexity, high, letters, letter_range, keep.

    `trusted` has the keys of trusted documents; three quarters of them train
    the word model and the others show what is usual. `perplexity` is that of a
    character by the whole model, and must not exceed `high`; `letters` is that
    by characters alone, and must lie in `letter_range`. The range is that of
    the trusted texts in the same language; a language without any, or null,
    has that of all trusted texts. `high` is the higher one of the two, as few
    texts say little on rare words. Null and empty texts are as usual and kept.
    Without any trusted text all documents are kept. Repeated rows are judged
    alike. The model is stored in files of about `shard_entries` entries, which
    do not change the result; tasks read them from the checkpoint folder.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text"))
    trusted = small_side(settled(trusted.select(F.col(key).alias("key")).distinct()))
    for_range = F.pmod(F.xxhash64("key"), F.lit(RANGE_SHARE)) == 0
    costs = text_bits(docs, docs.join(trusted.where(~for_range), "key", "left_semi"), shard_entries)
    seen = costs.join(trusted, "key", "left_semi")
    size, letters, own_size, own = seen.agg(
        F.sum("bytes"),
        F.sum("letters"),
        F.sum(F.when(for_range, F.col("bytes"))),
        F.sum(F.when(for_range, F.col("letters") + F.col("change"))),
    ).first()

    def perplexity(bits, usual):
        return F.pow(F.lit(2.0), (bits + PRIOR * usual) / (F.col("bytes") + PRIOR))

    def judged(frame):
        both = perplexity(F.col("letters") + F.col("change"), own / own_size if own_size else 0.0)
        return frame.withColumn("perplexity", both).withColumn(
            "letters", perplexity(F.col("letters"), letters / size if size else 0.0)
        )

    end = lambda of, share: F.percentile_approx(of, F.lit(share), F.lit(100_000))
    ends = F.struct(
        end("letters", OUTSIDE).alias("low"),
        end("letters", 1 - OUTSIDE).alias("high"),
        end(F.when(for_range, F.col("perplexity")), 1 - OUTSIDE).alias("words"),
    )
    seen = judged(seen)
    of_all = [F.lit(x).cast("double") for x in seen.agg(ends).first()[0]]
    ranges = settled(seen.where("language is not null").groupBy("language").agg(ends.alias("own")))
    low, high = F.coalesce("own.low", of_all[0]) / MARGIN, F.coalesce("own.high", of_all[1]) * MARGIN
    most = F.greatest("own.words", of_all[2]) * MARGIN
    usual = F.coalesce(F.col("letters").between(low, high), F.lit(True))
    return judged(costs).join(F.broadcast(ranges), "language", "left").select(
        F.col("key").alias(key),
        F.col("language").alias(language),
        "perplexity",
        most.alias("high"),
        "letters",
        F.array(low, high).alias("letter_range"),
        (usual & F.coalesce(F.col("perplexity") <= most, F.lit(True))).alias("keep"),
    )
