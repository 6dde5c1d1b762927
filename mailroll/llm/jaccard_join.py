"""Similarity join of whole texts on word shingles, under several token orders.

Two texts whose shingle sets have a Jaccard similarity of at least ``t`` share
a token among the first ``n - ceil(t * n) + 1`` tokens of each set, whatever
global order the tokens are put in.  A candidate must pass that test under
three orders before its similarity is computed:

1. rarest first: a text with that many tokens that no other text holds has
   only such tokens in front, so it is out without a partner being named;
2. by hash, tokens of many texts last: the texts left meet on shared front tokens;
3. by a second hash: checked on the two sets just before the exact count.

A passage that many texts hold comes last in the second order, so texts that
share it and little else don't meet, however many they are.

Texts that meet on a token are not paired with each other.  Each is compared
with the most typical of them; only texts which that leaves outside the
largest class of their meeting are compared with the rest, in blocks.  A group
of near copies therefore costs its size, not the square of it, and no link
between two classes is lost.

Most texts that meet outside a class share a rarer passage and little else.  Before
whole sets travel for that second comparison, a fixed quarter of the token
space decides: two sets that differ there by more than similar sets may differ
in all cannot link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from mailroll.llm.bloom import keep_ids
from mailroll.llm.components import connected_components
from mailroll.llm.exact_copies import drop_copies, mark_copies
from mailroll.llm.shared_files import stored
from mailroll.llm.words import mix, shingles, split_words, text_bytes, text_pieces

#: Words in a shingle, and the similarity of a link in percent.
SHINGLE_WORDS = 5
MIN_PERCENT = 75

#: Bytes of text whose tokens one bucket of the rarity count holds.
BUCKET_TEXT_BYTES = 8 << 20
#: Documents whose shared tokens one task adds up.
COUNTED_DOCS = 10_000
#: Tokens a task gathers before it passes them on, and tokens in a comparison block.
GATHERED_TOKENS = 700_000
BLOCK_TOKENS = 500_000

#: Texts from which on a token comes last in the order in which texts meet, and bits in the number of a token's cell
#: of the token space.  Cells are marked whole: a rare token in a marked one comes last too, in every text alike.
COMMON_TEXTS = 20
CELL_BITS = 26
_BITMAP_BITS = 15

_TEXT = "doc_id long, n_shingles long, set_a long, set_b long, shared long"
_CENSUS = "bucket int, tokens binary, owners binary, " + _TEXT
_COUNTS = ["part", "owners", "counts", "doc_id", "n_shingles", "set_a", "set_b", "shared"]


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted, in one array, and where each text's begin."""
    tokens, first = shingles(split_words(*text_bytes(texts)), size)
    for start, end in zip(first[:-1], first[1:]):
        tokens[start:end].sort()
    keep = np.ones(len(tokens), bool)
    keep[1:] = tokens[1:] != tokens[:-1]
    keep[first[:-1][first[:-1] < len(tokens)]] = True
    return tokens[keep], np.concatenate(([0], np.cumsum(keep)))[first]


def _census(size: int, buckets: int):
    """Per text its set's size and fingerprint; per bucket of the token space who holds what."""
    width = (1 << 64) // buckets + 1
    edges = np.array([min(i * width, (1 << 64) - 1) for i in range(1, buckets)], np.uint64)

    def rows(bucket, tokens, owners, doc_id, n, a, b, shared) -> pa.RecordBatch:
        size = len(bucket)
        fill = lambda x, kind: pa.nulls(size, kind) if x is None else pa.array(x, kind)
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket, pa.int32()), fill(tokens, pa.binary()), fill(owners, pa.binary())]
            + [fill(x, pa.int64()) for x in (doc_id, n, a, b, shared)],
            names=["bucket", "tokens", "owners", "doc_id", "n_shingles", "set_a", "set_b", "shared"],
        )

    def gathered(tokens: list, owners: list) -> Iterator[pa.RecordBatch]:
        tokens, owners = np.concatenate(tokens), np.concatenate(owners)
        order = np.argsort(tokens)
        tokens, owners = tokens[order], owners[order]
        same = tokens[1:] == tokens[:-1]
        again = np.concatenate(([False], same))
        repeated = again | np.concatenate((same, [False]))
        # What several texts of this task hold is settled here and passed on once, without an owner.
        ids, counts = np.unique(owners[repeated], return_counts=True)
        yield rows(ids % buckets, None, None, ids, None, None, None, counts)
        for settled in (False, True):
            chosen = repeated & ~again if settled else ~repeated
            own, low = owners[chosen], (tokens[chosen] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
            cuts = np.concatenate(([0], np.searchsorted(tokens[chosen], edges), [len(low)]))
            full = np.flatnonzero(np.diff(cuts))
            # Byte planes: the high bytes of ids are mostly alike and compress away.
            planes = None if settled else [own[cuts[i]: cuts[i + 1]].view(np.uint8).reshape(-1, 8).T.tobytes() for i in full]
            yield rows(full, [low[cuts[i]: cuts[i + 1]].tobytes() for i in full], planes, None, None, None, None, None)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, owned, count = [], [], 0
        for batch in batches:
            for piece in text_pieces(batch):
                tokens, first = shingle_sets(piece["text"], size)
                n = np.diff(first)
                ids = piece["doc_id"].to_pandas().astype("Int64")
                prints = []
                for salt in (0x51ED270B, 0x2545F491):
                    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(tokens ^ np.uint64(salt)), dtype=np.uint64)))
                    prints.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
                known = ids.notna().to_numpy()
                plain = ids.fillna(0).to_numpy(np.int64)
                yield rows(plain % buckets, None, None, ids, n, *prints, None)
                mine = np.repeat(known, n)
                held.append(tokens[mine])
                owned.append(np.repeat(plain, n)[mine])
                count += len(held[-1])
                if count >= GATHERED_TOKENS:
                    yield from gathered(held, owned)
                    held, owned, count = [], [], 0
        if count:
            yield from gathered(held, owned)

    return scan


def _part(ids: np.ndarray, parts: int) -> np.ndarray:
    """The part of each text, spread evenly whatever steps the ids are in."""
    return (mix(ids.astype(np.int64).view(np.uint64)) % np.uint64(parts)).astype(np.int32)


def _count_shared(parts: int):
    """Of one bucket: the rows on texts as they are, and how many tokens each text shares, packed by part of the texts."""

    def count(group: pa.Table) -> pa.Table:
        known = group.filter(pc.is_null(group["tokens"]))
        part = pa.array(_part(known["doc_id"].fill_null(0).to_numpy(), parts))
        texts = known.drop_columns(["bucket", "tokens"]).append_column("part", part)
        blobs = group.filter(pc.is_valid(group["tokens"]))
        if not blobs.num_rows:
            return texts.append_column("counts", pa.nulls(len(texts), pa.binary())).select(_COUNTS)
        tokens = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in blobs["tokens"]])
        owners = np.concatenate([
            np.ascontiguousarray(np.frombuffer(x.as_buffer(), np.uint8).reshape(8, -1).T).view(np.int64).ravel() if x.is_valid
            else np.zeros(len(own.as_buffer()) // 4, np.int64) for x, own in zip(blobs["owners"], blobs["tokens"])
        ])
        settled = np.repeat(pc.is_null(blobs["owners"]).to_numpy(), [len(x.as_buffer()) // 4 for x in blobs["tokens"]])
        order = np.argsort(tokens)
        tokens, owners, settled = tokens[order], owners[order], settled[order]
        starts = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1])))
        sizes = np.diff(np.concatenate((starts, [len(tokens)])))
        common = (sizes > 1) | np.logical_or.reduceat(settled, starts)
        ids, counts = np.unique(owners[np.repeat(common, sizes) & ~settled], return_counts=True)
        part = _part(ids, parts)
        order = np.argsort(part, kind="stable")
        ids, counts = ids[order], counts[order].astype(np.int64)
        full, first = np.unique(part[order], return_index=True)
        packed = [(i, ids[a:b].tobytes(), counts[a:b].tobytes()) for i, a, b in zip(full, first, [*first[1:], len(ids)])]
        found = pa.table({"part": pa.array([x[0] for x in packed], pa.int32()), "owners": pa.array([x[1] for x in packed], pa.binary()), "counts": pa.array([x[2] for x in packed], pa.binary())})
        return pa.concat_tables([texts, found], promote_options="default").select(_COUNTS)

    return count


def _add_up(group: pa.Table) -> pa.Table:
    """One row for each text of a part: its set, and how many tokens other texts have too."""
    rows = group.filter(pc.is_valid(group["n_shingles"])).select(["doc_id", "n_shingles", "set_a", "set_b"])
    rows = rows.sort_by([(name, "descending") for name in rows.column_names])
    ids = rows["doc_id"].to_pandas()
    rows = rows.filter(pa.array(~ids.duplicated().to_numpy()))
    packed, single = group.filter(pc.is_valid(group["counts"])), group.filter(pc.is_valid(group["shared"]))
    join = lambda column: np.frombuffer(b"".join(x.as_py() for x in column), np.int64)
    owners = np.concatenate((join(packed["owners"]), single["doc_id"].to_numpy()))
    counts = np.concatenate((join(packed["counts"]), single["shared"].to_numpy()))
    names, place = np.unique(owners, return_inverse=True)
    total = np.concatenate((np.bincount(place, counts, len(names)), [0])).astype(np.int64)
    ids = rows["doc_id"].fill_null(-1).to_numpy()
    at = np.searchsorted(names, ids)
    found = np.where(np.concatenate((names, [-1]))[at] == ids, total[at], 0)
    return rows.append_column("shared", pa.array(found, pa.int64()))


def _sets(size: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                tokens, first = shingle_sets(piece["text"], size)
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(tokens.view(np.int64)))
                chosen = (tokens & np.uint64(3)) == 0
                short = (tokens[chosen] >> np.uint64(2)).astype(np.uint32).view(np.int32)
                starts = np.concatenate(([0], np.cumsum(chosen)))[first]
                quarters = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(short))
                yield pa.RecordBatch.from_arrays([piece["doc_id"], lists, quarters], names=["id", "tokens", "quarter"])

    return scan


def _front(tokens: np.ndarray, percent: int) -> int:
    return len(tokens) - -(-percent * len(tokens) // 100) + 1


def _common_cells(sets: DataFrame) -> np.ndarray:
    """One bit for each cell of the token space: whether one of its tokens is in ``COMMON_TEXTS`` of the ``sets(tokens)``."""
    common = sets.select(F.explode("tokens").alias("token")).groupBy("token").count().where(F.col("count") >= COMMON_TEXTS)
    cell = F.shiftrightunsigned("token", 64 - CELL_BITS)
    bitmaps = common.select(F.shiftright(cell, _BITMAP_BITS).alias("bitmap"), cell.bitwiseAND((1 << _BITMAP_BITS) - 1).alias("bit"))
    marked = np.zeros((1 << (CELL_BITS - _BITMAP_BITS), (1 << _BITMAP_BITS) // 8), np.uint8)
    # 8 MB at most, whatever the number of texts.
    for row in bitmaps.groupBy("bitmap").agg(F.expr("bitmap_construct_agg(bit)").alias("bits")).collect():
        marked[row["bitmap"]] = np.frombuffer(row["bits"], np.uint8)
    return marked.ravel()


def _second_order(common: np.ndarray, percent: int):
    """The front tokens of each set by hash, those in ``common`` cells last."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fronts = []
            for row in batch["tokens"]:
                tokens = np.asarray(row.values)
                cells = tokens.view(np.uint64) >> np.uint64(64 - CELL_BITS)
                last = (common[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
                fronts.append(np.concatenate((tokens[~last], tokens[last]))[:_front(tokens, percent)])
            first = np.cumsum([0] + [len(x) for x in fronts])
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *fronts])))
            yield pa.RecordBatch.from_arrays([batch["id"], lists], names=["id", "front"])

    return scan


def _third_order(tokens: np.ndarray, percent: int) -> np.ndarray:
    """The front tokens under the second hash order, as their hashes there."""
    other = mix(tokens ^ np.uint64(0xA5A5A5A5))
    front = _front(tokens, percent)
    return np.partition(other, front - 1)[:front]


class _Holders:
    """Which of many sets hold a token, for counting what another set has in common with each."""

    def __init__(self, sets: list[np.ndarray]):
        tokens = np.concatenate(sets)
        order = np.argsort(tokens)
        self.tokens, self.owners, self.n = tokens[order], np.repeat(np.arange(len(sets)), [len(x) for x in sets])[order], len(sets)

    def common(self, tokens: np.ndarray) -> np.ndarray:
        low, high = np.searchsorted(self.tokens, tokens, "left"), np.searchsorted(self.tokens, tokens, "right")
        runs = high - low
        at = np.arange(int(runs.sum())) - np.repeat(np.cumsum(runs) - runs - low, runs)
        return np.bincount(self.owners[at], minlength=self.n)


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.asarray(x.values) for chunk in column.chunks for x in chunk]


def _possible(percent: int):
    """The rows of one block that may link with a row of another class, judged by a quarter of the token space.

    Sets of similarity ``p`` percent differ in at most ``(100 - p) / (100 + p)``
    of their summed sizes.  Tokens are cut to 32 bits here: two that fall
    together make sets look closer, so no link is lost.
    """

    def possible(group: pa.Table) -> pa.Table:
        few, n = group["few"].to_numpy(zero_copy_only=False), group["n"].to_numpy().astype(np.int64)
        classes, sets = group["class"].to_numpy(), _lists(group["tokens"])
        many, keep = np.flatnonzero(~few), np.zeros(len(few), bool)
        if len(many):
            held, sizes = _Holders([sets[i] for i in many]), np.array([len(sets[i]) for i in many])
            for i in np.flatnonzero(few):
                apart = sizes + len(sets[i]) - 2 * held.common(sets[i])
                near = ((100 + percent) * apart <= (100 - percent) * (n[many] + n[i])) & (classes[many] != classes[i])
                keep[many[near]] = True
                keep[i] = near.any()
        return group.filter(pa.array(keep)).select(["pivot", "id", "n", "class", "few"])

    return possible


def _compare(percent: int):
    """Links between the ``few`` and the ``many`` of one block, enough to connect their classes."""

    def compare(group: pa.Table) -> pa.Table:
        ids, few = group["id"].to_numpy(), group["few"].to_numpy(zero_copy_only=False)
        _, classes = np.unique(group["class"].to_numpy(), return_inverse=True)
        sets = [x.view(np.uint64) for x in _lists(group["tokens"])]
        many, links = np.flatnonzero(~few), []
        if len(many):
            sizes = np.array([len(sets[i]) for i in many])
            whole, fronts = _Holders([sets[i] for i in many]), _Holders([_third_order(sets[i], percent) for i in many])
            for i in np.flatnonzero(few):
                near = (fronts.common(_third_order(sets[i], percent)) > 0) & (classes[many] != classes[i])
                if not near.any():
                    continue
                common = whole.common(sets[i])
                near &= 100 * common >= percent * (sizes + len(sets[i]) - common)
                while near.any():
                    other = many[np.argmax(near)]
                    links.append((ids[i], ids[other]))
                    classes[classes == classes[other]] = classes[i]
                    near &= classes[many] != classes[i]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def near_duplicate_classes(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each document of ``docs(doc_id, text)``.

    Two documents link when ``100 * |common| >= min_percent * |union|`` of
    their sets of distinct ``shingle_words``-word shingles; the component is
    the smallest id reachable over links.  Words are runs without white space,
    A-Z in lower case.  A text with fewer words is one shingle; a null, empty
    or blank text has none and links with nothing.  Other columns are ignored.
    An id on several rows stands for the row with the most shingles; rows with
    a null id count as one document without links.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    marks = stored(mark_copies(docs).select("doc_id", "keep_id"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, parts = 1 + size // BUCKET_TEXT_BYTES, 1 + marks.count() // COUNTED_DOCS
    # Exact copies are left out: what a text shares with its copies says nothing.
    found = stored(
        drop_copies(docs).mapInArrow(_census(shingle_words, buckets), _CENSUS)
        .groupBy("bucket").applyInArrow(_count_shared(parts), "part int, owners binary, counts binary, " + _TEXT)
        .groupBy("part").applyInArrow(_add_up, _TEXT)
    )
    # Equal sets are one member from here on.
    same = ["n_shingles", "set_a", "set_b"]
    members = stored(
        found.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("id"), F.max("shared").alias("shared"))
    )
    left = members.where(F.col("shared") * 100 >= F.col("n_shingles") * min_percent)
    classes = connected_components(_links(docs, left, shingle_words, min_percent))
    named = members.join(classes, "id", "left").select(*same, F.coalesce("component", "id").alias("class"))
    placed = stored(found.join(stored(named), same, "left").select(F.col("doc_id").alias("keep_id"), "n_shingles", "class"))
    every = stored(marks.join(placed, marks["keep_id"].eqNullSafe(placed["keep_id"]), "left").select("doc_id", "n_shingles", "class"))
    # Copies count too: the smallest id of a class may be one.
    smallest = stored(every.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")).where("n > 1"))
    return every.join(smallest, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _links(docs: DataFrame, left: DataFrame, size: int, percent: int) -> DataFrame:
    """``(a, b)``: links enough to connect every class of similar sets."""
    texts = keep_ids(docs, left.select(F.col("id").alias("doc_id")))
    sets = stored(
        texts.mapInArrow(_sets(size), "id long, tokens array<long>, quarter array<int>").withColumn("n", F.size("tokens")).where("n > 0")
    )
    front = stored(sets.select("id", "tokens").mapInArrow(_second_order(_common_cells(sets), percent), "id long, front array<long>"))
    # The text with most of its tokens in others is the likeliest to be what they were copied from.
    central = left.select("id", (F.col("shared") / F.col("n_shingles")).alias("central"))
    fronts = front.join(central, "id").select("id", "central", F.explode("front").alias("token"))
    meetings = stored(
        fronts.groupBy("token").agg(F.max(F.struct("central", -F.col("id"))).alias("first"), F.min("id").alias("low"), F.max("id").alias("high"))
        .where("low < high").select("token", (-F.col("first.col2")).alias("pivot"))
    )
    met = stored(fronts.join(meetings, "token").select("pivot", "id").distinct())
    sizes = sets.select("id", "n")

    # Everyone who met against the pivot of the meeting.
    alone = F.col("id").alias("class")
    near_size = lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b)
    pivots = sizes.select(F.col("id").alias("pivot"), F.col("n").alias("pivot_n"))
    many = stored(
        met.where("pivot <> id").join(sizes, "id").join(pivots, "pivot").where(near_size(F.col("n"), F.col("pivot_n"))).select("pivot", "id", "n", alone)
    )
    few = many.select("pivot").distinct().select("pivot", F.col("pivot").alias("id"), F.lit(0).alias("n"), F.col("pivot").alias("class"))
    whole = sets.select("id", "tokens")
    near = stored(_in_blocks(few, many, whole).applyInArrow(_compare(percent), "a long, b long"))

    # Those outside the largest class of a meeting against all that met there.
    classes = connected_components(near)
    placed = stored(
        met.join(sizes, "id").join(classes, "id", "left").select("pivot", "id", "n", F.coalesce("component", "id").alias("class"))
    )
    largest = placed.groupBy("pivot", "class").count().groupBy("pivot").agg(
        F.max(F.struct("count", "class"))["class"].alias("main"), F.count("*").alias("n_classes")
    )
    mixed = stored(placed.join(stored(largest.where("n_classes > 1")), "pivot"))
    outside = mixed.where("class <> main").select("pivot", "id", "n", "class")
    spans = stored(outside.groupBy("pivot").agg(F.min("n").alias("low"), F.max("n").alias("high")))
    near_span = (100 * F.col("n") >= percent * F.col("low")) & (percent * F.col("n") <= 100 * F.col("high"))
    inside = mixed.join(spans, "pivot").where(near_span).select("pivot", "id", "n", "class")
    quarters = sets.select("id", F.col("quarter").alias("tokens"))
    possible = stored(
        _in_blocks(outside, inside, quarters)
        .applyInArrow(_possible(percent), "pivot long, id long, n int, class long, few boolean").distinct()
    )
    rest = _in_blocks(possible.where("few"), possible.where("not few"), whole).applyInArrow(_compare(percent), "a long, b long")
    return near.union(rest)


def _in_blocks(few: DataFrame, many: DataFrame, sets: DataFrame) -> GroupedData:
    """For each pivot, its ``few`` beside its ``many`` with their ``sets(id, tokens)``, in blocks of bounded size."""
    blocks = lambda rows, name: rows.groupBy("pivot").agg((1 + F.floor(F.sum("n") / BLOCK_TOKENS)).cast("int").alias(name))
    counts = stored(blocks(few, "rows").join(blocks(many, "columns"), "pivot"))
    spread = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    side = lambda rows, is_few: (
        rows.join(counts, "pivot")
        .withColumn("row", spread("rows") if is_few else every("rows"))
        .withColumn("column", every("columns") if is_few else spread("columns"))
        .select("pivot", "row", "column", "id", "n", "class", F.lit(is_few).alias("few"))
    )
    return side(few, True).union(side(many, False)).join(sets, "id").groupBy("pivot", "row", "column")
