"""Small hand-built captures with known timing and bundle results."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import types as T

T0 = datetime(2024, 1, 1)


def at(ms: float) -> datetime:
    return T0 + timedelta(microseconds=round(ms * 1000))


# (seq, ms after T0, kind, payload): pending -> hash, head -> (height, [hashes] or None)
TIMING_EVENTS = [
    (1, 0, "pending", "a"),
    (2, 1000, "head", (100, ["a", "d1"])),
    (3, 2000, "pending", "b"),
    (4, 3000, "pending", "c"),
    (5, 3500, "pending", "b"),
    (6, 4000, "pending", "e"),
    (7, 5000, "pending", "z"),
    (8, 13000, "head", (101, ["d2", "c", "b"])),
    (9, 14000, "head", (101, ["d2", "c"])),
    (10, 15000, "pending", "d1"),
    (11, 25000, "head", (102, None)),
    (12, 26000.6, "pending", "f"),
    (13, 37000, "head", (103, ["e", "f", "d3"])),
]

# hash -> (block_number, tx_index, is_dark, is_warm, arrival_block, delay_ms, arrival_index, inclusion_index)
TIMING_EXPECTED = {
    "d1": (100, 1, True, False, 100, 0, 1, 1),
    "d2": (101, 0, True, True, 101, 0, 6, 2),
    "c": (101, 1, False, True, 100, 10000, 3, 3),
    "b": (101, 2, False, False, 100, 11000, 2, 4),
    "e": (103, 0, False, True, 100, 33000, 4, 6),
    "f": (103, 1, False, True, 102, 10999, 9, 7),
    "d3": (103, 2, True, True, 103, 0, 10, 8),
}


def full_hash(name: str) -> str:
    """A valid-looking hash built from a short name (made up for the tests)."""
    hexed = name.encode().hex()
    return "0x" + hexed.rjust(64, "0")


def timing_frames(spark, run_id="r1", hash_fn=lambda h: h):
    """(sightings, heads, inclusions) frames of the timing fixture."""
    sightings, heads, incl = [], [], []
    for seq, ms, kind, payload in TIMING_EVENTS:
        if kind == "pending":
            sightings.append((run_id, seq, at(ms), hash_fn(payload)))
        else:
            height, txs = payload
            heads.append((run_id, seq, at(ms), height))
            for pos, h in enumerate(txs or []):
                incl.append((run_id, seq, pos, at(ms), height, hash_fn(h), pos, 21000, Decimal(10 ** 9)))
    s = spark.createDataFrame(sightings, "run_id string, seq long, seen_at timestamp_ntz, hash string")
    h = spark.createDataFrame(heads, "run_id string, seq long, seen_at timestamp_ntz, block_number long")
    i = spark.createDataFrame(incl, "run_id string, seq long, pos int, seen_at timestamp_ntz, "
                              "block_number long, hash string, tx_index int, gas long, gas_price decimal(38,0)")
    return s, h, i


def raw_capture_frames(spark, run_id="r1"):
    """The timing fixture as raw captured tables (hex bodies, mixed-case hashes)."""
    sightings, heads, bodies = [], [], []
    for seq, ms, kind, payload in TIMING_EVENTS:
        if kind == "pending":
            sightings.append((seq, at(ms), full_hash(payload).upper().replace("0X", "0x"), run_id))
        else:
            height, txs = payload
            heads.append((seq, at(ms), height, run_id))
            body = None if txs is None else [
                (full_hash(h), hex(pos), hex(21000), hex(10 ** 9)) for pos, h in enumerate(txs)]
            bodies.append((seq, run_id, hex(height), body))
    from txclock.schemas import BLOCK_BODIES, BLOCK_HEADS, MEMPOOL_SIGHTINGS
    return (spark.createDataFrame(sightings, MEMPOOL_SIGHTINGS),
            spark.createDataFrame(heads, BLOCK_HEADS),
            spark.createDataFrame(bodies, BLOCK_BODIES))


# Bundle fixture: all in block 200. Member spec: "D" warm dark, ("L", delay_ms, block_delay)
# warm lit, ("C", delay_ms, block_delay) cold lit, "?" no timing row.
BUNDLE_MEMBERS = {
    0: ["D", ("L", 500, 1), "D"],
    1: ["D", ("L", 700, 1)],
    2: [("L", 30000, 3), "D"],
    3: ["D"],
    4: [("L", 200, 1), ("L", 400, 1)],
    5: ["D", "D", ("L", 900, 2), "D"],
    6: ["?", ("L", 300, 1), "D"],
    7: ["D", ("L", 0, 1), "D"],
    8: ["D", ("C", 800, 5), "D"],
    10: ["?", "?"],
}
# bundle 9 has members at indexes 0, 1 and 3 (no index 2)
BUNDLE_9 = [(0, "D"), (1, ("L", 600, 1)), (3, "D")]

# bundle -> (tx_count, first_dark, last_dark, not_dark_count, within_n, class)
BUNDLE_EXPECTED = {
    0: (3, True, True, 1, True, "sandwich"),
    1: (2, True, False, 1, True, "frontrun"),
    2: (2, False, True, 1, False, "backrun"),
    3: (1, True, True, 0, True, "other"),
    4: (2, False, False, 2, True, "other"),
    5: (4, True, True, 1, False, "sandwich"),
    6: (3, False, True, 1, True, "backrun"),
    7: (3, True, True, 0, True, "other"),
    8: (3, True, True, 0, False, "other"),
    9: (3, True, False, 1, True, "frontrun"),
    10: (2, False, False, 0, True, "other"),
}


def bundle_frames(spark, run_id="r1"):
    """(members, timing) frames of the bundle fixture."""
    members, timing = [], []
    specs = [(b, list(enumerate(m))) for b, m in BUNDLE_MEMBERS.items()] + [(9, BUNDLE_9)]
    n = 0
    for bundle, entries in specs:
        for idx, spec in entries:
            n += 1
            h = f"h{bundle}_{idx}"
            members.append((h, idx, bundle, 200, f"eoa{n % 3}", f"to{n % 2}", 21000, Decimal(10 ** 9), Decimal(5), Decimal(7)))
            if spec == "?":
                continue
            if spec == "D":
                timing.append((run_id, h, 200, idx, True, True, 0, 200))
            else:
                kind, delay, bdelay = spec
                timing.append((run_id, h, 200, idx, kind == "L", False, delay, 200 - bdelay))
    m = spark.createDataFrame(members, "hash string, member_index int, bundle int, block_number long, "
                              "eoa_address string, to_address string, gas_used long, "
                              "gas_price decimal(38,0), coinbase_transfer decimal(38,0), "
                              "total_miner_reward decimal(38,0)")
    t = spark.createDataFrame(timing, "run_id string, hash string, block_number long, tx_index int, "
                              "is_warm boolean, is_dark boolean, delay_ms long, arrival_block long")
    return m, t
