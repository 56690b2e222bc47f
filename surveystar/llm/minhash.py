"""Near-duplicate documents by MinHash signatures, joined over an inverted index.

The coordinates of a document's signature, each with its value, are its tokens. Two similar
documents have at least ``matches`` tokens in common. So they still meet if each is posted under
all its tokens but the ``matches - 1`` most frequent ones: this prefix leaves out what many
documents share, and documents with fewer tokens in common with others altogether. Where two
documents meet, the rest of their collisions is counted, and pairs below the threshold are
skipped. What remains is confirmed on the full sets of word shingles.

Large groups of copies would give a quadratic number of pairs. So the members of a posting list
are first compared with its most typical one, and afterwards only members that this has not yet
connected. Lists with many such members are dealt anew by the rarest shingles of the full sets,
where parities of the sets rule out most pairs that are just not similar enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.llm.components import components
from surveystar.session import stored

COORDINATES, MATCHES = 32, 14
# Into so many cells the shingles of a set are dealt for its parities.
_CELLS = 512
# So many counters tell common shingles from rare ones.
_COUNTERS = 1 << 20
# Odd factors that mix word hashes into shingles and shingles into coordinates.
_FACTORS = np.random.default_rng(42).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_LANES = [f"lanes{i}" for i in range(COORDINATES // 4)]
# In each field of 16 bits: all below bit 14, and all but bit 14.
_BELOW, _REST = 0x3FFF3FFF3FFF3FFF, 0xBFFFBFFFBFFFBFFF - (1 << 64)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """The distinct hashes of a text's runs of ``size`` words, A-Z lower-cased, in order.

    A text of fewer words is one run; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    width = min(size, len(words))
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    runs = reduce(add, [codes[i:len(codes) - width + 1 + i] * _FACTORS[i] for i in range(width)])
    runs = (runs ^ (runs >> np.uint64(32))) * _FACTORS[size + width]
    return np.unique(runs ^ (runs >> np.uint64(29)))


def signature(runs: np.ndarray) -> np.ndarray:
    """The smallest value of all ``runs`` under each coordinate's own order, as 32-bit numbers."""
    least = [(runs * factor).min() >> np.uint64(32) for factor in _FACTORS[-COORDINATES:]]
    return np.array(least, dtype=np.uint32)


def _profiles(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"], batch["text"]):
            runs = shingles(text, size)
            values = signature(runs) if len(runs) else np.zeros(COORDINATES, dtype=np.uint32)
            rows.append((doc, len(runs), xxhash.xxh3_128_digest(runs.tobytes()), values.view(np.int32), *(values & 0x7FFF).astype(np.uint16).view(np.int64)))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "values", *_LANES])


def _matches() -> Column:
    """In how many coordinates the signatures of ``x`` and ``y`` agree, four to a long.

    Only 15 bits of each value are compared, which can count too many but never too few. Adding
    carries into bit 14 of a field unless the field is zero, that is, equal on both sides.
    """
    def equal(lanes: str) -> Column:
        differ = F.col(f"x.{lanes}").bitwiseXOR(F.col(f"y.{lanes}"))
        below = F.lit(_BELOW).cast("long")
        return 64 - F.bit_count((differ.bitwiseAND(below) + below).bitwiseOR(differ).bitwiseOR(F.lit(_REST).cast("long")))

    return reduce(add, map(equal, _LANES))


def _can_link(percent: int, matches: int) -> Column:
    sizes = F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent
    return sizes & (_matches() >= matches)


def _parities(packed: Column) -> Column:
    """Which cells hold an odd number of a set's shingles, 64 cells to a long."""
    @F.pandas_udf("array<long>")
    def of(sets: pd.Series) -> pd.Series:
        cells = [(np.frombuffer(own, np.uint64) % np.uint64(_CELLS)).astype(np.int64) for own in sets]
        return pd.Series([np.packbits(np.bincount(c, minlength=_CELLS) % 2 == 1).view(np.int64) for c in cells])

    return of(packed)


def _few_differ(percent: int) -> Column:
    """Whether the sets of ``x`` and ``y`` can share ``percent`` of their union, by their parities.

    Every cell of different parity holds a shingle that only one of the sets has.
    """
    differing = reduce(add, [F.bit_count(F.col("x.odd")[i].bitwiseXOR(F.col("y.odd")[i])) for i in range(_CELLS // 64)])
    return differing * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent)


def _sets(docs: DataFrame, nodes: DataFrame, used: DataFrame, size: int) -> DataFrame:
    """``node`` and ``packed``: the full shingle sets of the nodes in ``used``."""
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(t, size) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["doc_id"], "key": [xxhash.xxh3_128_digest(s.tobytes()) for s in found],
                                "packed": [s.tobytes() for s in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    # An id can stand on several rows; the key tells which of their texts the node is.
    sets = (docs.join(used, F.col("doc_id") == F.col("used"), "left_semi").mapInPandas(packed, f"id {kind}, key binary, packed binary")
            .join(nodes.select("node", "set_key"), (F.col("id") == F.col("node")) & (F.col("key") == F.col("set_key")))
            .dropDuplicates(["node"]).select("node", "packed"))
    return stored(sets, "sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, percent: int, size: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets share ``percent`` of their union."""
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def alike(x: bytes, y: bytes) -> bool:
            shared = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
            return 100 * shared >= percent * ((len(x) + len(y)) // 8 - shared)

        return pd.Series([alike(x, y) for x, y in zip(left, right)], dtype=bool)

    pairs = stored(pairs.select("a", "b").distinct(), "pairs")
    used = stored(pairs.select(F.col("a").alias("used")).union(pairs.select("b")).distinct(), "used")
    sets = _sets(docs, nodes, used, size)
    left, right = (sets.select(F.col("node").alias(own), F.col("packed").alias(f"set_{own}")) for own in "ab")
    return stored(pairs.join(left, "a").join(right, "b").where(similar("set_a", "set_b")).select("a", "b"), "links")


def _open_lists(members: DataFrame) -> DataFrame:
    """The ``members`` of lists that hold several components, with each list's largest one
    (``main``) and the number of members outside it (``outside``)."""
    parts = members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    lists = (parts.groupBy("key").agg(F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("main"))
             .where(F.col("main.n") < F.col("all"))
             .select(F.col("key").alias("of"), F.col("main.component").alias("main"), (F.col("all") - F.col("main.n")).alias("outside")))
    return stored(members.join(stored(lists, "lists"), F.col("key") == F.col("of")).drop("of"), "open")


def _outside_pairs(members: DataFrame, can_link: Column) -> DataFrame:
    """Pairs of one list in different components: members outside the largest one with all.

    Only members of opposite ``side`` (or both of side 0) meet.
    """
    one = members.select("key", F.col("component").alias("cx"), "main", F.col("side").alias("sx"), F.col("own").alias("x"))
    other = members.select("key", F.col("component").alias("cy"), F.col("side").alias("sy"), F.col("own").alias("y"))
    once = (F.col("cy") == F.col("main")) | (F.col("x.node") < F.col("y.node"))
    return (one.where(F.col("cx") != F.col("main")).join(other, "key").where((F.col("sx") == -F.col("sy")) & (F.col("cx") != F.col("cy")) & once & can_link)
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))


def _counts(sets: DataFrame) -> np.ndarray:
    """How many of the sets' shingles each of ``_COUNTERS`` counters has: never fewer than the sets with any one of them."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at, n = np.unique(np.frombuffer(b"".join(batch["packed"]), np.uint64) % np.uint64(_COUNTERS), return_counts=True)
            yield pd.DataFrame({"at": at.astype(np.int32), "n": n})

    found = sets.select("packed").mapInPandas(counted, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(_COUNTERS, dtype=np.int64)
    counts[found["at"]] = found["n"]
    return counts


def _rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``members`` posted anew under their rarest shingles.

    Two sets that share ``percent`` of their union differ in few shingles, so they have one in
    common among the first of each, in any order that is the same for all sets. Rare ones come first
    by ``_counts``, whose size is fixed however many shingles there are. How many it takes depends on
    both sizes. Each member is therefore posted once for every class of sizes (3 % wide) that a
    partner can have. ``own`` also gets the parities ``odd`` of the set.
    """
    counts, share, step = _counts(sets), percent / 100, math.log(1.03)
    reach = math.ceil(-math.log(share) / step) + 1

    def posted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for node, packed in zip(batch["node"], batch["packed"]):
                runs = np.frombuffer(packed, np.uint64)
                often = counts[runs % np.uint64(_COUNTERS)]
                order = np.lexsort((runs, often))
                own = math.floor(math.log(len(runs)) / step + 1e-9)
                others = np.arange(own - reach, own + reach + 1)
                # Rounding may only make the prefix longer.
                common = np.ceil((len(runs) + np.exp(others * step)) * (share / (1 + share)) - 1e-6)
                prefix = np.clip(len(runs) - common + 1, 0, len(runs)).astype(int)
                at = order[np.concatenate([np.arange(n) for n in prefix])]
                rows = pd.DataFrame({"of": node, "run": runs[at].view(np.int64), "class": own, "other": np.repeat(others, prefix)})
                yield rows[often[at] > 1]

    kind = sets.schema["node"].dataType.simpleString()
    lists = sets.mapInPandas(posted, f"of {kind}, run long, class int, other int").select(
        "of", F.xxhash64("run", F.least("class", "other"), F.greatest("class", "other")).alias("key"),
        F.signum(F.col("class") - F.col("other")).cast("int").alias("side"))
    odd = sets.select("node", _parities(F.col("packed")).alias("odd"))
    return (members.join(odd, F.col("own.node") == F.col("node")).select("component", F.col("own").withField("odd", F.col("odd")).alias("own"))
            .join(lists, F.col("own.node") == F.col("of")).select("key", "side", "component", "own"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *, percent: int = 80, size: int = 5,
                    matches: int = MATCHES, most_outside: int = 50) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of each document.

    Documents are linked if their sets of ``size``-word shingles share at least ``percent`` of
    their union. The component is the smallest id reachable over links, the document's own
    included; the document with that id is kept. Null texts and texts without words have an
    empty set and link with nothing. A row with a null id links nothing, has no component and is kept.

    Where more than ``most_outside`` members of a posting list are outside its largest component,
    their pairs are found by their rarest shingles instead, which loses none.

    With the default ``matches``, a pair that is just similar enough at 80 % is missed with a
    probability of about one in a million, at 85 % of one in a hundred million; the more similar
    a pair, the less likely it is missed.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind, lanes = docs.schema["doc_id"].dataType.simpleString(), ", ".join(f"{c} long" for c in _LANES)
    rows = stored(docs.mapInPandas(lambda batches: _profiles(batches, size),
                                   f"doc_id {kind}, n_shingles long, set_key binary, values array<int>, {lanes}"), "profiles")
    # Equal sets are one node, so exact copies cost nothing further on.
    nodes = stored(rows.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()).groupBy("set_key")
                   .agg(F.min("doc_id").alias("node"), *[F.first(c).alias(c) for c in ("n_shingles", "values", *_LANES)]), "nodes")
    tokens = nodes.select("node", F.posexplode("values").alias("at", "value")).select("node", F.xxhash64("at", "value").alias("key"))
    shared = stored(tokens.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1), "shared")
    # Rarest first, in the same order for all documents.
    ordered = stored(tokens.join(shared, "key").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("tokens"), F.sum("n").alias("common"))
                     .where(F.size("tokens") >= matches), "tokens")
    own = F.struct("node", F.col("n_shingles").alias("n"), "common", *_LANES).alias("own")
    postings = stored(ordered.join(nodes, "node").select(own, F.explode(F.slice("tokens", 1, F.size("tokens") - matches + 1)).alias("token"))
                      .select(F.col("token.key").alias("key"), "own"), "postings")

    # The most typical member of a list is the one whose tokens most others share.
    hubs = postings.groupBy(F.col("key").alias("of")).agg(F.max_by("own", F.struct("own.common", "own.node")).alias("y"))
    can_link = _can_link(percent, matches)
    first = _confirmed(postings.select("key", F.col("own").alias("x")).join(hubs, F.col("key") == F.col("of"))
                       .where((F.col("x.node") != F.col("y.node")) & can_link).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")),
                       docs, nodes, percent, size)
    joined = components(first)
    members = (postings.join(joined, F.col("own.node") == F.col("node"), "left")
               .select("key", F.lit(0).alias("side"), "own", F.coalesce("component", "own.node").alias("component")))
    open_ = _open_lists(members)
    pairs = _outside_pairs(open_.where(F.col("outside") <= most_outside), can_link)
    crowded = stored(open_.where(F.col("outside") > most_outside).select("component", "own").dropDuplicates(["component", "own"]), "crowded")
    if not crowded.isEmpty():
        sets = _sets(docs, nodes, crowded.select(F.col("own.node").alias("used")), size)
        pairs = pairs.union(_outside_pairs(_open_lists(_rare_shingles(crowded, sets, percent)), can_link & _few_differ(percent)))
    rest = _confirmed(pairs, docs, nodes, percent, size)
    linked = components(first.union(rest)).withColumnRenamed("node", "linked")
    found = nodes.join(linked, F.col("node") == F.col("linked"), "left").select(
        F.col("set_key").alias("of_set"), F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (rows.join(found, F.col("set_key") == F.col("of_set"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")))
