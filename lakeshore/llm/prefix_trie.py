"""The trie of conversation prefixes, found by composable fingerprints.

Conversations that start alike share work: a prefix computed once serves all of them.
Here every conversation is also rebuilt on a new head, the first turns of a base
conversation followed by its own later turns, and the trie is that of the rebuilt ones.
Rebuilt texts are never made.  A sequence of turns has the fingerprint

    turn_1 * B + turn_2 * B^2 + ... + turn_n * B^n   (mod p),

a sum of hash products.  Sequences under concatenation form a monoid, and so do these
sums: a head followed by a suffix is the head's sum plus the suffix's, shifted by a power
of B.  So the sums of stored conversations give those of all rebuilt prefixes, and a long
conversation is summed in blocks that are joined in the same way.

Equal fingerprints alone do not make prefixes equal.  Every prefix row refers to its last
turn as stored and to the prefix before it; if a group agrees in both, at every depth, all
its members are equal.  References stand for exact texts, which is checked too.  Should any
check fail, all is repeated with other hashes.

Defined results: null roles and texts count as empty; rows without a ``conv_id`` belong to
no conversation and are left out; turns of one number are ordered by their hash, so
repeated rows stay repeated; without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import materialize

#: The modulus, a Mersenne prime whose products fit 64 bits, and how many sums with
#: different bases make up a fingerprint.
PRIME, SUMS = (1 << 31) - 1, 4
#: Turns of a base conversation that a head can take.
LONGEST_HEAD = 5
#: Conversations with one base, and turns or ids handled by one window or group.
FAMILY, BLOCK = 100, 4096

#: The columns of a prefix's fingerprint, of the one without its last turn, and of a node.
_SUMS, _PARENT = [f"s{i}" for i in range(SUMS)], [f"q{i}" for i in range(SUMS)]
_NODE = ["depth", *_SUMS]


def _power(base: int, exponent: Column, prime: int) -> Column:
    """``base ** exponent``, multiplied up from one table for every four bits."""
    result = F.lit(1).cast("long")
    for shift in range(0, 32, 4):
        table = F.array(*[F.lit(pow(base, digit << shift, prime)).cast("long") for digit in range(16)])
        digit = F.shiftright(exponent.cast("long"), shift).bitwiseAND(F.lit(15)).cast("int")
        result = result * F.get(table, digit) % prime
    return result


def _product(i: int, base: int, at: str, prime: int) -> Column:
    """What a turn adds to the i-th sum: its own hash times a power of the base."""
    return F.pmod(F.xxhash64("r0", "r1", F.lit(i)), F.lit(prime)) * _power(base, F.col(at), prime) % prime


def running_totals(rows: DataFrame, block: str, order: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """``rows`` with running totals per ``conv_id``, in the order of ``block`` and then
    ``order``; the summed values are at least 0.  A window sees one block, and a small
    summary carries totals over, so no conversation is too long for one task."""
    within = Window.partitionBy("conv_id", block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({name: F.sum(value.cast("long")).over(within) for name, value in totals.items()})
    before = Window.partitionBy("conv_id").orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", block).agg(*[F.max(name).alias(f"_{name}") for name in totals])
    blocks = blocks.select("conv_id", block, *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in totals])
    return rows.join(blocks, ["conv_id", block]).withColumns(
        {name: F.col(name) + F.col(f"_{name}") for name in totals}).drop(*[f"_{name}" for name in totals])


def _fingerprinted(turns: DataFrame, bases: Sequence[int], prime: int) -> DataFrame:
    """Every turn's place in its conversation (``at``), its reference (``r0, r1``), and the
    fingerprint of the conversation up to and with it."""
    placed = running_totals(turns, "block", ["turn", "r0", "r1"], {"at": F.lit(1)})
    placed = placed.withColumn("block", F.floor(F.col("at") / BLOCK))
    summed = running_totals(placed, "block", ["at"], {s: _product(i, bases[i], "at", prime) for i, s in enumerate(_SUMS)})
    return summed.select("conv_id", "at", "r0", "r1", "chars", *[(F.col(s) % prime).alias(s) for s in _SUMS])


def _rebuilt(turns: DataFrame, head_turns: Column, bases: Sequence[int], prime: int) -> DataFrame:
    """One row per rebuilt conversation and depth, the root included: ``conv_id, depth``,
    the fingerprint, the reference to the last turn, and ``ends`` where the conversation
    has no further turn."""
    fields = ["at", *_SUMS, "r0", "r1", "chars"]
    turn = F.struct(*fields)
    firsts = turns.groupBy("conv_id").agg(F.max("at").alias("n"), F.sort_array(
        F.collect_list(F.when(F.col("at") <= LONGEST_HEAD, turn))).alias("firsts"))
    heads = firsts.where(F.col("conv_id") % FAMILY == 0).select(F.col("conv_id").alias("base_id"), F.col("firsts").alias("head"))
    convs = firsts.withColumn("h", head_turns).withColumn("base_id", F.col("conv_id") - F.col("conv_id") % FAMILY) \
        .join(heads, "base_id", "left") \
        .withColumn("head", F.when(F.col("h") > 0, F.slice(F.coalesce("head", F.array().cast(firsts.schema["firsts"].dataType)), 1, F.col("h")))
                    .otherwise(F.array().cast(firsts.schema["firsts"].dataType)))
    convs = convs.withColumn("k", F.size("head")).withColumn("n_turns", F.col("k") + F.greatest(F.col("n") - F.col("h"), F.lit(0)))

    zero = F.lit(0).cast("long")
    root = F.struct(*[zero.alias(name) for name in fields])
    upper = convs.select("conv_id", "n_turns", F.inline(F.concat(F.array(root), "head"))).withColumnRenamed("at", "depth")

    # A suffix's sum is that of the whole less that of what it leaves out.  A base shorter
    # than the head moves it up, which divides its products by as many powers of B.
    lower = turns.join(convs.select("conv_id", "h", "k", "n_turns", F.get("firsts", F.col("h") - 1).alias("left_out"),
                                    F.get("head", F.col("k") - 1).alias("head")).where("n > h"), "conv_id").where("at > h")
    moved = {}
    for i, base in enumerate(bases):
        back = F.array(*[F.lit(pow(base, -up, prime)).cast("long") for up in range(LONGEST_HEAD + 1)])
        suffix = F.pmod(F.col(f"s{i}") - F.coalesce(f"left_out.s{i}", zero), F.lit(prime))
        moved[f"s{i}"] = (suffix * F.get(back, F.col("h") - F.col("k")) + F.coalesce(f"head.s{i}", zero)) % prime
    lower = lower.withColumns(moved).withColumn("depth", F.col("at") - F.col("h") + F.col("k"))
    columns = ["conv_id", *_NODE, "r0", "r1", "chars", (F.col("depth") == F.col("n_turns")).alias("ends")]
    return upper.select(*columns).union(lower.select(*columns))


def _with_parents(rows: DataFrame, bases: Sequence[int], prime: int) -> DataFrame:
    """``rows`` with the fingerprint without the last turn, null for the root."""
    return rows.withColumns({q: F.when(F.col("depth") > 0, F.pmod(F.col(_SUMS[i]) - _product(i, bases[i], "depth", prime), F.lit(prime)))
                             for i, q in enumerate(_PARENT)})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node from its sorted pieces of ids, which pass through one by one."""
    key, digest = None, None

    def result() -> pa.RecordBatch:
        columns = [pa.array([part], pa.int64()) for part in key]
        return pa.RecordBatch.from_arrays([*columns, pa.array([digest.hexdigest()])], [*_NODE, "ends_sha256"])

    for batch in batches:
        *nodes, ids = [batch.column(name).to_pylist() for name in (*_NODE, "ids")]
        for *node, piece in zip(*nodes, ids):
            if node != key:
                if key is not None:
                    yield result()
                key, digest = node, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(piece.encode())
    if key is not None:
        yield result()


def _ends(rows: DataFrame) -> DataFrame:
    """Per node that a conversation ends at, the SHA-256 of those conversations' ids."""
    pieces = rows.where("ends").groupBy(*_NODE, F.floor(F.col("conv_id") / BLOCK).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "piece").select(*_NODE, "ids") \
        .mapInArrow(_digests, ", ".join(f"{name} long" for name in _NODE) + ", ends_sha256 string")


def _nodes(rows: DataFrame) -> DataFrame:
    """One row per node; ``alike`` tells whether all members agree in what they refer to."""
    said = F.struct(*_PARENT, "r0", "r1")
    return rows.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"),
        *[F.min(q).alias(q) for q in _PARENT], (F.min(said) == F.max(said)).alias("alike"))


def prefix_trie(conversations: DataFrame, head_turns: Column, primes: Sequence[int] = (PRIME,) * 8) -> DataFrame:
    """The nodes of the trie of all rebuilt ``conversations`` (``conv_id, turn, role, text``).

    ``head_turns`` gives, from ``conv_id``, how many turns a conversation takes from its
    base, at most ``LONGEST_HEAD``; the base is the first id of its hundred.  One row per
    node: ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (characters that sharing saves in the
    subtree) and ``ends_sha256`` (of the ids of the conversations that end there).
    ``primes``: a modulus for each attempt at fingerprints without a clash.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    for attempt, prime in enumerate(primes):
        bases = [pow(3 + 2 * attempt, 1_000_003 + i, prime) for i in range(SUMS)]
        refer = [F.xxhash64(F.lit(2 * attempt + i), *part).alias(f"r{i}") for i, part in enumerate([(role, text), (text, role)])]
        turns = materialize(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long"), F.col("turn").cast("long"), *refer, F.length(text).cast("long").alias("chars"))
            .withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-1 << 62))), "turns")
        texts = conversations.select(role.alias("role"), text.alias("text")).distinct().select(*refer)
        rows = _rebuilt(materialize(_fingerprinted(turns, bases, prime), "turn-sums"), head_turns, bases, prime)
        rows = materialize(_with_parents(rows, bases, prime), "prefixes")
        nodes = materialize(_nodes(rows), "prefix-nodes")
        clashes = nodes.agg(F.count_if(~F.col("alike"))).first()[0] or texts.groupBy("r0", "r1").count().agg(F.count_if(F.col("count") > 1)).first()[0]
        if not clashes:
            return _described(rows, nodes)
    raise RuntimeError("no attempt gave prefix fingerprints without a clash")


def _described(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    parents = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *[F.col(q).alias(s) for q, s in zip(_PARENT, _SUMS)]) \
        .agg(F.count("*").alias("n_children"))
    counted = materialize(nodes.join(parents, _NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
                          .withColumn("leaf", (F.col("n_children") == 0).cast("long"))
                          .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")), "counted-nodes")

    # The nodes that a conversation is the smallest member of are one chain down to its end.
    # A node's subtree is the rest of its own chain and the whole chains of its other members.
    chains = counted.groupBy("conv_id").agg(F.sum("leaf").alias("all_leaves"), F.sum("saved").alias("all_saved"))
    others = rows.join(counted.select(*_NODE, F.col("conv_id").alias("smallest")), _NODE).where("conv_id <> smallest") \
        .join(chains, "conv_id").groupBy(*_NODE).agg(F.sum("all_leaves").alias("other_leaves"), F.sum("all_saved").alias("other_saved"))
    above = running_totals(counted.withColumn("block", F.floor(F.col("depth") / BLOCK)), "block", ["depth"],
                           {"leaves_to": F.col("leaf"), "saved_to": F.col("saved")})

    def subtree(kind: str, own: str) -> Column:
        rest = F.col(f"all_{kind}") - F.col(f"{kind}_to") + F.col(own)
        return (rest + F.coalesce(f"other_{kind}", F.lit(0))).cast("long")

    names = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(s).alias(q) for q, s in zip(_PARENT, _SUMS)],
                         F.col("conv_id").alias("parent_conv_id"))
    return above.join(chains, "conv_id").join(others, _NODE, "left").join(_ends(rows), _NODE, "left") \
        .join(names, ["depth", *_PARENT], "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", subtree("leaves", "leaf").alias("n_leaves"),
            subtree("saved", "saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
