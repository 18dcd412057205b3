"""Shards made of fixed virtual slots.

Records are hashed into a few thousand slots, once and for all. A small map
says which shard holds each slot. Rebalancing edits the map, so only the edited
slots' records move, and each edit is stored as a new version of the map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.sources.storage import FileSystem

SLOTS = 4096
MAP_SCHEMA = "slot int, shard int, bytes long, records long"


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; depends on nothing but its key."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slot: str, size: str) -> dict[int, tuple[int, int]]:
    """Bytes and records of each slot that has any: one row per slot at most."""
    rows = records.groupBy(slot).agg(F.sum(size).alias("bytes"), F.count("*").alias("records")).collect()
    return {r[slot]: (r["bytes"], r["records"]) for r in rows}


def rebalanced(shard_of: list[int], sizes: dict[int, int], shards: int) -> list[int]:
    """The slot map after moving slots from the fullest to the emptiest shard.

    A slot moves only if that narrows the gap between the two; what fits half
    the gap best moves first. It ends when no move helps. Slots of shards that
    no longer exist go to the emptiest ones first.
    """
    shard_of = list(shard_of)
    load = [0] * shards
    for slot, shard in enumerate(shard_of):
        if shard < shards:
            load[shard] += sizes.get(slot, 0)
    for slot in sorted((s for s, shard in enumerate(shard_of) if shard >= shards), key=lambda s: (-sizes.get(s, 0), s)):
        shard_of[slot] = load.index(min(load)) if sizes.get(slot) else slot % shards
        load[shard_of[slot]] += sizes.get(slot, 0)
    held: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in enumerate(shard_of):
        if sizes.get(slot):
            held[shard].add(slot)
    while True:
        full, empty = load.index(max(load)), load.index(min(load))
        gap = load[full] - load[empty]
        fitting = [s for s in held[full] if sizes[s] < gap]
        if not fitting:
            return shard_of
        slot = min(fitting, key=lambda s: (abs(2 * sizes[s] - gap), s))
        held[full].remove(slot)
        held[empty].add(slot)
        load[full] -= sizes[slot]
        load[empty] += sizes[slot]
        shard_of[slot] = empty


def store_map(spark: SparkSession, shard_of: list[int], sizes: dict[int, tuple[int, int]], folder: str, version: int) -> str:
    """Writes one version of the slot map; an existing version is never replaced."""
    rows = [(slot, shard, *sizes.get(slot, (0, 0))) for slot, shard in enumerate(shard_of)]
    path = f"{folder}/version={version}"
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(path)
    return path


def stored_map(spark: SparkSession, folder: str) -> tuple[int, list[int] | None]:
    """The number of the next version and the last complete map; None if there is none.

    A version whose writer was stopped is passed over and its number is not used again.
    """
    files = FileSystem(spark, folder)
    versions = sorted(int(name.partition("=")[2]) for name in files.list_names(folder) if name.startswith("version="))
    complete = [v for v in versions if files.exists(f"{folder}/version={v}/_SUCCESS")]
    if not complete:
        return (versions[-1] + 1 if versions else 0), None
    rows = spark.read.parquet(f"{folder}/version={complete[-1]}").orderBy("slot").collect()
    return versions[-1] + 1, [r["shard"] for r in rows]


def balanced_map(records: DataFrame, slot: str, size: str, shards: int, folder: str, slots: int = SLOTS) -> str:
    """Edits the folder's last slot map to suit the records and stores it as the next version.

    Only the slots that the edit moves change their shard, so a corpus that has
    grown a little, or got another shard, stays where it is for the most part.
    A new folder starts with the even map. Returns the path of the new version.
    """
    spark = records.sparkSession
    sizes = slot_sizes(records, slot, size)
    version, last = stored_map(spark, folder)
    if last is None:
        last = [s % shards for s in range(slots)]
        store_map(spark, last, sizes, folder, version)
        version += 1
    if len(last) != slots:
        raise ValueError(f"the map in {folder} has {len(last)} slots, not {slots}; their number is fixed")
    return store_map(spark, rebalanced(last, {s: b for s, (b, _) in sizes.items()}, shards), sizes, folder, version)


def text_bytes(text: Column) -> Column:
    """What a document costs to store: its UTF-8 bytes and one more for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shard_documents(docs: DataFrame, folder: str, shards: int = 8, slots: int = SLOTS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All columns of the documents, the virtual slot and the shard; no row moves.

    ``folder`` keeps the versions of the slot map: a run edits the last one and
    stores the next. Existing columns named
    ``virtual_slot`` or ``shard`` are replaced. Rows with a null id share one
    slot, rows that repeat an id share theirs.
    """
    placed = docs.withColumn("virtual_slot", slot_of(F.col(id_column), slots))
    sized = placed.select("virtual_slot", text_bytes(F.col(text_column)).alias("size"))
    shard_map = docs.sparkSession.read.parquet(balanced_map(sized, "virtual_slot", "size", shards, folder, slots))
    shard_map = shard_map.select(F.col("slot").alias("virtual_slot"), "shard")  # one row per slot
    return placed.drop("shard").join(F.broadcast(shard_map), "virtual_slot")


def shard_places(docs: DataFrame, folder: str, shards: int = 8, slots: int = SLOTS,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The shard of each document and its place in it, from 0 without gaps.

    Sizes of the shards are near equal. A place is the number of records in
    the shard's earlier slots plus the rank within the slot, so no shard is
    ever sorted as a whole. Null texts count as empty. ``folder`` keeps the
    versions of the slot map.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    narrow = docs.select(
        F.col(id_column).alias("doc_id"), text_bytes(F.col(text_column)).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), slot_of(F.col(id_column), slots).alias("virtual_slot"))
    shard_map = docs.sparkSession.read.parquet(balanced_map(narrow, "virtual_slot", "size", shards, folder, slots))
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    shard_map = shard_map.select(
        F.col("slot").alias("virtual_slot"), "shard", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("earlier"))
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (narrow.withColumn("rank", rank).join(F.broadcast(shard_map), "virtual_slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("earlier") + F.col("rank") - 1).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"))
