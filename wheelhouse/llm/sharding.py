"""Sharding by balanced label propagation.

Documents with equal texts are linked.  They start on shards drawn by hash;
then, round by round, linked documents move to the shard where most of their
neighbours are, as far as its capacity allows.  At the end every group of
linked documents settles whole, on that shard if it has room and on another one
if not.  Unlinked documents fill the shards up, so that row counts differ by
one at most.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelhouse.llm import ranks
from wheelhouse.sources.storage import stored
from wheelhouse.sources.tables import read_table

SHARDS = 40
ROUNDS = 6


def fraction(*of: str | Column) -> Column:
    """A number from 0 to 1 drawn from the hash of ``of``."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 20)) / (1 << 20)


def by_shard(rows: DataFrame, shard: str, shards: int) -> list[int]:
    """Sum of ``rows`` per shard; one number each comes to the driver."""
    sums = dict(rows.groupBy(shard).agg(F.sum("rows")).collect())
    return [sums.get(s, 0) for s in range(shards)]


def grants(flows: dict[tuple[int, int], int], room: list[int]) -> list[float]:
    """Share of the wishes for each shard that it can take: into its room, and the places of those that leave it.

    ``flows`` has the rows that wish to move for every (from, to).
    """
    shares = [1.0] * len(room)
    asked = [sum(n for (_, t), n in flows.items() if t == s) for s in range(len(room))]
    for _ in range(100):
        left = list(room)
        for (s, t), n in flows.items():
            left[s] += n * shares[t]
        shares = [min(p, r / a) if a else 0.0 for p, r, a in zip(shares, left, asked)]
    return shares


def propagate(cohorts: DataFrame, capacity: list[int], rounds: int = ROUNDS) -> DataFrame:
    """Move cohorts (link, origin, rows) between shards; adds ``home``, where each ends.

    A cohort is all rows of one link group that started on one shard, so even
    a group that holds a third of all rows is 40 small units.  In each round a
    cohort wishes for the shard with most rows of its group, shards with room
    first among equals.  If wishes for a shard exceed the places it has and
    those that others leave, a matching share is granted, drawn by hash.
    """
    spark, shards = cohorts.sparkSession, len(capacity)
    state = stored(spark, cohorts.withColumn("home", F.col("origin")), "shard-round")
    for turn in range(rounds):
        load = by_shard(state, "home", shards)
        room = [max(0, c - n) for c, n in zip(capacity, load)]
        has_room = F.get(F.array(*map(F.lit, room)), F.col("home")) > 0
        votes = state.groupBy("link", "home").agg(F.sum("rows").alias("votes"))
        best = votes.groupBy("link").agg(
            F.max_by("home", F.struct("votes", has_room, F.xxhash64("link", "home"))).alias("wish")
        )
        wishes = stored(spark, state.join(best, "link"), "shard-wishes")
        asked = wishes.where("wish != home").groupBy("home", "wish").agg(F.sum("rows")).collect()
        if not asked:
            break
        granted = F.array(*map(F.lit, grants({(s, t): n for s, t, n in asked}, room)))
        moves = fraction("link", "origin", F.lit(turn)) < F.get(granted, F.col("wish"))
        state = wishes.withColumn("home", F.when(moves, F.col("wish")).otherwise(F.col("home"))).drop("wish")
        state = stored(spark, state, "shard-round")
    return state


def pack(groups: list[tuple[int, int, int]], room: list[int]) -> dict[tuple[int, int], list[tuple[int, int]]]:
    """Shards for whole groups, given as (home, size, number of such groups).

    Larger groups choose first.  Groups stay at home as far as there is room;
    the others go to the fullest shard that still takes them.  Gives (shard,
    number of groups) pairs for every (home, size), and takes the places off
    ``room``.  Groups that no shard takes whole are left out.
    """
    by_size, places = defaultdict(list), defaultdict(list)
    for home, size, n in groups:
        by_size[size].append((home, n))

    def settle(home: int, size: int, n: int, shard: int) -> int:
        fit = min(n, room[shard] // size)
        if fit:
            room[shard] -= fit * size
            places[home, size].append((shard, fit))
        return n - fit

    for size in sorted(by_size, reverse=True):
        away = [(home, settle(home, size, n, home)) for home, n in sorted(by_size[size])]
        for home, n in away:
            for shard in sorted(range(len(room)), key=room.__getitem__) if n else ():
                n = settle(home, size, n, shard)
    return dict(places)


def settle_whole(cohorts: DataFrame, capacity: list[int]) -> DataFrame:
    """(link, origin, shard) of the cohorts whose group fits on one shard, and of most others.

    A group belongs to the shard where most of its rows are.  The driver sees
    how many groups of each size belong to each shard, never the groups: there
    are fewer sizes than the square root of twice the number of rows.  Groups
    above a shard's capacity, of which there are fewer than shards, are placed
    cohort by cohort, so that they fill few shards; their last cohort is left
    to fill gaps that smaller groups leave.
    """
    spark = cohorts.sparkSession
    votes = cohorts.groupBy("link", "home").agg(F.sum("rows").alias("votes"))
    groups = votes.groupBy("link").agg(
        F.sum("votes").alias("size"), F.max_by("home", F.struct("votes", F.xxhash64("link", "home"))).alias("home")
    )
    groups = stored(spark, groups, "shard-groups")
    room, fits = list(capacity), F.col("size") <= max(capacity)
    large = cohorts.join(groups.where(~fits).select("link"), "link").select("link", "origin", "rows").collect()
    spread, last = [], {link: origin for link, origin, _ in sorted(large)}
    for link, origin, rows in sorted(large):
        if origin == last[link]:
            continue
        # The shard that the group already shares comes first, then the emptiest one.
        used = {shard for other, _, shard in spread if other == link}
        shard = min(range(len(room)), key=lambda s: (room[s] < rows, s not in used, -room[s]))
        if room[shard] >= rows:
            room[shard] -= rows
            spread.append((link, origin, shard))

    whole = groups.where(fits).withColumn("kind", F.struct("home", "size"))
    whole = ranks.bucketed(whole, "link", ranks.buckets_for(sum(capacity)))
    counts = stored(spark, whole.groupBy("kind", ranks.BUCKET).agg(F.count("*").alias("rows")), "shard-kinds")
    places = pack(counts.groupBy("kind.home", "kind.size").agg(F.sum("rows")).collect(), room)
    ends = [
        ((home, size), [sum(n for _, n in found[: i + 1]) for i in range(len(found))], [shard for shard, _ in found])
        for (home, size), found in places.items()
    ]
    ends = spark.createDataFrame(ends, "kind struct<home: int, size: long>, ends array<long>, shards array<int>")
    ranked = ranks.positions(whole, ranks.bucket_starts(counts, "kind", []).drop("rows"), ["kind", ranks.BUCKET], "link")
    shard = F.get("shards", F.size(F.filter("ends", lambda end: end <= F.col(ranks.POSITION))))
    settled = ranked.join(ends, "kind").select("link", shard.alias("shard")).where("shard IS NOT NULL")
    return cohorts.join(settled, "link").select("link", "origin", "shard").union(
        spark.createDataFrame(spread, "link long, origin int, shard int")
    )


def assign(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """One row per document: ``doc`` (its columns), shard and slot.

    Slots run from 0 without gaps in every shard, and shards hold equally many
    rows, give or take one.  Null texts are linked to each other, as equal
    texts are.  Repeated rows are placed each.  An empty table gives no rows.
    """
    rows = docs.select(
        F.struct("*").alias("doc"), F.xxhash64("text").alias("link"), F.xxhash64("doc_id", "text").alias("mark")
    ).withColumn("origin", F.pmod(F.xxhash64("mark"), F.lit(shards)).cast("int"))
    cohorts = stored(docs.sparkSession, rows.groupBy("link", "origin").agg(F.count("*").alias("rows")), "shard-cohorts")
    total = cohorts.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    linked = cohorts.groupBy("link").agg(F.sum("rows").alias("n")).where("n > 1").select("link")
    # Stored, so that Spark knows its size and shuffles the texts for this join only if it is large.
    homes = stored(docs.sparkSession, settle_whole(propagate(cohorts.join(linked, "link"), capacity, rounds), capacity), "shard-homes")

    # All other rows go where places are left.
    settled = rows.join(homes.withColumnRenamed("shard", "home"), ["link", "origin"], "left").fillna(-1, "home")
    settled = ranks.bucketed(settled, "mark", ranks.buckets_for(total))
    counts = settled.groupBy("home", ranks.BUCKET).agg(F.count("*").alias("rows"))
    counts = stored(docs.sparkSession, counts, "shard-counts")
    starts = ranks.bucket_starts(counts, "home", []).drop("rows")
    placed = ranks.positions(settled, starts, ["home", ranks.BUCKET], "mark")

    load = by_shard(counts.where("home >= 0"), "home", shards)
    ends = [0]
    for n, c in zip(load, capacity):
        ends.append(ends[-1] + c - n)
    numbers = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    home, position = F.col("home"), F.col(ranks.POSITION)
    other = F.size(F.filter(numbers(ends[1:]), lambda end: end <= position))
    placed = placed.withColumn("shard", F.when(home >= 0, home).otherwise(other))
    slot = F.when(home >= 0, position).otherwise(
        position - F.get(numbers(ends), F.col("shard")) + F.get(numbers(load), F.col("shard"))
    )
    return placed.select("doc", "shard", slot.alias("slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every stored document, with its size in bytes and checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return assign(docs).select(
        "doc.doc_id", "doc.size", "doc.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
