"""Find groups of devices that repeatedly fail together, which suggests a common cause.

An *onset* is a minute in which a device has a fault after a minute without one. Two devices at the
same site are *linked* if they share at least two onsets, and each group is a connected component.

A fleet-wide incident gives much of a site the same onset, so these *crowded* minutes are hot keys
and are never self-joined. Three optimizations reduce the work without dropping any links:

* Devices with identical onsets have identical links, so only one representative (the *leader*)
  looks them up.
* Each device is indexed by every pair of its onsets that includes a crowded minute, so any match
  on such a key is a true link. Only sparse minutes are joined directly. In both cases, a device's
  cost beyond its true links is bounded by its own history, regardless of site size.
* Devices that share an index key are stored as bitmasks, so links are merged and counted one
  *tile* of 63 devices at a time.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    collect_list,
    concat,
    count,
    explode,
    getbit,
    posexplode,
    size,
    sort_array,
    when,
)

from fleetpulse.functions.bits import explode_positions, lowest_bit, single_bit
from fleetpulse.functions.numbers import floor_div
from fleetpulse.operators.components import connected_components
from fleetpulse.operators.messages import faults
from fleetpulse.operators.numbering import add_sort_positions
from fleetpulse.operators.presence import (
    compute_presence_with_previous,
    unpack_masks,
    subtract_mask,
)
from fleetpulse.operators.running import preceding_rows_frame
from fleetpulse.runtime import materialize
from fleetpulse.settings import MINUTE_WINDOWS, DEFAULTS, Settings

# A minute is crowded if its device count times this weight exceeds those devices' mean onset count.
CROWD_WEIGHT = 16.0
TILE_SIZE = 63

_HISTORY_COLUMNS = ["site", "crowded", "sparse"]


def find_cofault_groups(
    messages: DataFrame,
    devices: DataFrame,
    settings: Settings = DEFAULTS,
    crowd_weight: float = CROWD_WEIGHT,
) -> DataFrame:
    """Return each linked device with its number of ``links``, ``group_id`` and ``group_size``.

    ``group_id`` is the smallest ``dev_id`` in the group. ``crowd_weight`` only affects performance.
    """
    histories = _build_onset_histories(
        faults(messages, settings), devices, crowd_weight
    )
    # Sort by history so devices that are likely to be linked get adjacent positions and share tiles.
    numbered_devices = materialize(
        add_sort_positions(histories, [*_HISTORY_COLUMNS, "dev_id"])
    )
    leaders = numbered_devices.groupBy(*_HISTORY_COLUMNS).agg(
        F.min("position").alias("leader")
    )
    grouped_matches = (
        _meetings(leaders, numbered_devices)
        .filter("mask != 0")
        .groupBy("leader", "tile")
    )
    adjacency_masks = materialize(grouped_matches.agg(bit_or("mask").alias("mask")))

    link_counts = adjacency_masks.groupBy("leader").agg(
        (F.sum(bit_count("mask")) - 1).alias("links")
    )
    components = connected_components(_build_spanning_edges(adjacency_masks))
    members = (
        numbered_devices.join(leaders.join(link_counts, "leader"), _HISTORY_COLUMNS)
        .join(components.withColumnRenamed("node", "position"), "position")
        .select("dev_id", "site", "links", "component")
    )
    groups = members.groupBy("component").agg(
        F.min("dev_id").alias("group_id"), count("*").alias("group_size")
    )
    members_with_groups = members.join(groups, "component")
    return members_with_groups.select(
        "dev_id", "site", "group_id", "group_size", "links"
    )


def _build_onset_histories(
    fault_heartbeats: DataFrame, devices: DataFrame, crowd_weight: float
) -> DataFrame:
    """Return the sorted ``crowded`` and ``sparse`` onsets each device shares within its site."""
    minute_presence = compute_presence_with_previous(fault_heartbeats, MINUTE_WINDOWS)
    onset_masks = minute_presence.withColumn("onset", subtract_mask("fail", "was_fail"))
    onsets = materialize(
        unpack_masks(onset_masks, ["onset"], keep=["dev_id"])
        .join(devices.filter("site IS NOT NULL").select("dev_id", "site"), "dev_id")
        .withColumn("onsets", count("*").over(Window.partitionBy("dev_id")))
    )
    minute_stats = onsets.groupBy("site", "window_no").agg(
        count("*").alias("devices"), avg("onsets").alias("mean_onsets")
    )
    is_crowded = col("devices") * crowd_weight > col("mean_onsets")
    return (
        onsets.join(minute_stats.filter("devices > 1"), ["site", "window_no"])
        .groupBy("dev_id", "site")
        .agg(
            sort_array(collect_list(when(is_crowded, col("window_no")))).alias(
                "crowded"
            ),
            sort_array(collect_list(when(~is_crowded, col("window_no")))).alias(
                "sparse"
            ),
        )
        .filter(size("crowded") + size("sparse") >= 2)
    )


def _meetings(leaders: DataFrame, numbered_devices: DataFrame) -> DataFrame:
    """Return a ``mask`` of linked devices for each match between a ``leader`` and a ``tile``."""

    def explode_onset_pairs(devices: DataFrame) -> DataFrame:
        onsets = concat("crowded", "sparse")
        remaining_onsets = F.slice(onsets, col("index") + 2, size(onsets))
        crowded_onsets = devices.select(
            "*", posexplode("crowded").alias("index", "minute")
        )
        return crowded_onsets.withColumn("other", explode(remaining_onsets))

    def explode_sparse_onsets(devices: DataFrame) -> DataFrame:
        return devices.withColumn("minute", explode("sparse"))

    def join_leaders_to_tiles(
        explode_keys: Callable[[DataFrame], DataFrame], *join_keys: str
    ) -> DataFrame:
        tiles = explode_keys(numbered_devices).groupBy(
            *join_keys, floor_div("position", TILE_SIZE).alias("tile")
        )
        inverted_index = tiles.agg(
            bit_or(single_bit(col("position") % TILE_SIZE)).alias("mask")
        )
        return (
            explode_keys(leaders)
            .select("leader", *join_keys)
            .join(inverted_index, list(join_keys))
        )

    # A link requires either one match on an onset pair or two matches on single onsets.
    preceding_rows = preceding_rows_frame(
        Window.partitionBy("leader", "tile").orderBy("minute")
    )
    repeat_match_mask = col("mask").bitwiseAND(bit_or("mask").over(preceding_rows))
    pair_matches = join_leaders_to_tiles(
        explode_onset_pairs, "site", "minute", "other"
    ).select("leader", "tile", "mask")
    return pair_matches.union(
        join_leaders_to_tiles(explode_sparse_onsets, "site", "minute").select(
            "leader", "tile", repeat_match_mask
        )
    )


def _build_spanning_edges(adjacency_masks: DataFrame) -> DataFrame:
    """Build a reduced edge list that preserves connectivity.

    The first device in each mask acts as the representative for that mask.
    """
    tile_start = col("tile") * TILE_SIZE
    masks_with_peer = adjacency_masks.withColumn(
        "peer", tile_start + lowest_bit(col("mask"))
    )
    intra_mask_edges = (
        masks_with_peer.select("tile", "mask", "peer")
        .distinct()
        .withColumn("bit", explode_positions(TILE_SIZE))
        .filter(getbit("mask", "bit") == 1)
        .select((tile_start + col("bit")).alias("node"), "peer")
    )
    return intra_mask_edges.union(masks_with_peer.select("leader", "peer"))
