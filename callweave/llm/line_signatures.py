"""Banded MinHash signatures of the character shingles of lines. Built-in functions only.

There are three kinds of bands, and the cheaper a kind is, the more shingles it needs to keep to the miss rate:

- A large set deals its hashes into bins, and each band takes the minima of a few bins.
- A smaller one would leave too many bins empty. Its hashes are sorted on a ring, and each band takes the first
  few after its own point of that ring.
- With fewer still such bands would overlap and fail together, so it takes one minimum under each of many
  permutations.

Sets of the sizes in between get both kinds of bands, so that two similar lines always have one kind in common.
"""

import math
import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions.columns import let
from callweave.operators.scaling import with_computed

# Updating an aggregate costs more than hashing, so one row carries several shingles.
_SHINGLES_PER_ROW = 8
# Every shingle is tested against each bin of its group of bands. Being prime, this lets any step visit all bands.
_BANDS_PER_GROUP = 5
# With fewer, bands borrow so much from each other that they miss more pairs than independent ones.
_SHINGLES_PER_BIN = 1.4


@dataclass(frozen=True)
class LineSimilarity:
    """When two lines count as copies, and how candidates are found.

    Lines of similarity ``s`` share no band with a probability of about ``(1 - s ** rows_per_band) ** bands``.
    Unless ``bands`` is given, there are as many as bring that down to ``miss_rate`` at the threshold: by default
    20, which miss 3 in 100,000 pairs at 0.8 and 4 in ten million at 0.85.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int | None = None
    rows_per_band: int = 4
    seed: int = 0
    miss_rate: float = 3e-5

    def __post_init__(self):
        if self.bands is None and not (
            0 < self.threshold <= 1 and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "To derive the bands, threshold must lie in (0, 1] and miss_rate in (0, 1)."
            )

    @property
    def n_bands(self) -> int:
        """The given number of ``bands``, or else the fewest that keep to ``miss_rate``."""
        if self.bands is not None:
            return self.bands
        one_band_misses = 1 - self.threshold**self.rows_per_band
        return (
            math.ceil(math.log(self.miss_rate, one_band_misses))
            if one_band_misses
            else 1
        )

    @property
    def coordinates(self) -> int:
        """The length of a signature. A set of at least this many shingles is signed on the ring."""
        return self.n_bands * self.rows_per_band

    @property
    def groups(self) -> int:
        """The number of groups that the bins of all bands are kept in."""
        return math.ceil(self.n_bands / _BANDS_PER_GROUP)

    @property
    def fills_bins(self) -> int:
        """A set of at least this many shingles is signed in bins."""
        return math.ceil(
            _SHINGLES_PER_BIN * self.groups * _BANDS_PER_GROUP * self.rows_per_band
        )


def _get_shingle_offsets(characters: Column, size: int) -> Column:
    return F.sequence(
        F.lit(1),
        F.greatest(F.octet_length(characters) - 4 * size + 1, F.lit(1)),
        F.lit(4),
    )


def _hash_shingle(characters: Column, start: Column, size: int) -> Column:
    return F.xxhash64(F.substring(characters, start, 4 * size))


def shingles(line: str, size: int) -> Column:
    """All windows of ``size`` characters, as 64-bit hashes. A shorter line is its only window.

    They are cut from UTF-32, where any character is reached in constant time.
    """

    def windows(characters: Column) -> Column:
        return F.transform(
            _get_shingle_offsets(characters, size),
            lambda start: _hash_shingle(characters, start, size),
        )

    return let(F.encode(line, "UTF-32"), windows)


def compute_binned_bands(
    rows: DataFrame, keys: list[str], similarity: LineSimilarity
) -> DataFrame:
    """The ``bands`` of the ``line`` of each value of ``keys``, from the minima of bins; lines too short are left out.

    ``is_large`` is true only if every similar line is sure to fill the bins too. Unlike functions on arrays, all
    of this runs as generated code, and it needs no shuffle if ``rows`` are partitioned by ``keys``.
    """
    size = similarity.shingle_chars
    height = similarity.rows_per_band
    groups = similarity.groups
    bins = _BANDS_PER_GROUP * height
    # Each shingle sets one bit of a bitmap, so a line has at least as many different shingles as bits are set.
    words = math.ceil(bins / 8)
    bit = "shiftleft(1L, int(shiftright(shingle, 58)))"
    mask = random.Random(similarity.seed).getrandbits(64) - 2**63

    def minimum(band: int, row: int) -> str:
        # An empty bin borrows from another band, and each row looks through the bands in an order of its own.
        step = row % (_BANDS_PER_GROUP - 1) + 1
        order = (
            (band + turn * step) % _BANDS_PER_GROUP * height + row
            for turn in range(_BANDS_PER_GROUP)
        )
        return f"coalesce({', '.join(f'bin{index}' for index in order)})"

    def signature(band: int) -> str:
        group, within = divmod(band, _BANDS_PER_GROUP)
        return f"xxhash64({band}, max(band{within}) filter (where group = {group}))"

    def share(shift: int, parts: int) -> str:
        return f"int(shiftright((shiftright(shingle, {shift}) & 65535) * {parts}, 16))"

    minima = (
        rows.where(F.octet_length("line") >= similarity.fills_bins + size - 1)
        .select(*keys, F.encode("line", "UTF-32").alias("characters"))
        .withColumn("start", F.explode(_get_shingle_offsets(F.col("characters"), size)))
        .select(
            *keys,
            _hash_shingle(F.col("characters"), F.col("start"), size)
            .bitwiseXOR(mask)
            .alias("shingle"),
        )
        .selectExpr(
            "*",
            f"{share(0, groups)} as group",
            f"{share(16, bins)} as bin",
            f"{share(32, words)} as word",
        )
        .groupBy(*keys, "group")
        .agg(
            *(
                F.expr(f"min(shingle) filter (where bin = {index}) as bin{index}")
                for index in range(bins)
            ),
            *(
                F.expr(f"bit_or({bit}) filter (where word = {word}) as bits{word}")
                for word in range(words)
            ),
        )
    )
    banded = minima.selectExpr(
        *keys,
        "group",
        *(
            f"xxhash64({', '.join(minimum(band, row) for row in range(height))}) as band{band}"
            for band in range(_BANDS_PER_GROUP)
        ),
        f"{' + '.join(f'coalesce(bit_count(bits{word}), 0)' for word in range(words))} as n_bits",
    )
    return banded.groupBy(*keys).agg(
        F.array(*(F.expr(signature(band)) for band in range(similarity.n_bands))).alias(
            "bands"
        ),
        (F.sum("n_bits") * similarity.threshold >= similarity.fills_bins).alias(
            "is_large"
        ),
    )


def _compute_ring_bands(ring: Column, similarity: LineSimilarity) -> Column:
    """For each of evenly spaced points, a hash of the next few in the sorted array ``ring``, which wraps around."""
    arc = 2**64 // similarity.n_bands
    size = F.size(ring)
    first = random.Random(similarity.seed).randrange(arc) - 2**63
    points = F.array(
        *(
            F.lit(first + band * arc).cast("bigint")
            for band in range(similarity.n_bands)
        )
    )
    halvings = F.sequence(F.log2(size).cast("int"), F.lit(0))

    def bands(steps: Column) -> Column:
        def band(point: Column, index: Column) -> Column:
            # A binary search for the number of hashes before the point.
            return F.aggregate(
                steps,
                F.lit(0),
                lambda at, step: F.when(
                    F.try_element_at(ring, at + step) < point, at + step
                ).otherwise(at),
                lambda at: F.xxhash64(
                    index,
                    *(
                        ring[(at + row) % size]
                        for row in range(similarity.rows_per_band)
                    ),
                ),
            )

        return F.transform(points, band)

    return let(
        F.transform(
            halvings, lambda power: F.call_function("shiftleft", F.lit(1), power)
        ),
        bands,
    )


def with_ring_bands(rows: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """``rows`` with the ``bands`` of their ``line`` under one permutation; null if it has too few shingles.

    ``is_small`` marks those lines and all that could be similar to one of them. They need ``independent_bands``.
    ``n_shingles`` is the size of the line's set.
    """
    ring = F.sort_array(F.array_distinct(shingles("line", similarity.shingle_chars)))
    size = F.size("ring")
    return with_computed(rows, ring=ring).select(
        *rows.columns,
        F.when(
            size >= similarity.coordinates,
            _compute_ring_bands(F.col("ring"), similarity),
        ).alias("bands"),
        (size * similarity.threshold < similarity.coordinates).alias("is_small"),
        size.alias("n_shingles"),
    )


def compute_minhash_bands(
    node_lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """The ``bands`` of each ``node``, from the first shingle of its ``line`` under a permutation per coordinate."""
    slots = range(_SHINGLES_PER_ROW)
    count = similarity.n_bands
    masks = random.Random(similarity.seed)

    def minimum(coordinate: int) -> Column:
        # The mask permutes the hashes, and the shift picks other bits to order by.
        shift = coordinate % 32
        mask = masks.getrandbits(64) - 2**63
        return F.expr(
            f"min(least({', '.join(f'shiftleft(h{slot} ^ ({mask}L), {shift})' for slot in slots)}))"
        )

    bands = [
        F.xxhash64(*map(minimum, range(band, similarity.coordinates, count)))
        for band in range(count)
    ]
    hashes = F.array_distinct(shingles("line", similarity.shingle_chars))
    # A line is far smaller than its partial signature, so the shuffle comes first.
    return (
        with_computed(node_lines.repartition("node"), hashes=hashes)
        .selectExpr(
            "node",
            "hashes",
            f"explode(sequence(0, size(hashes) - 1, {_SHINGLES_PER_ROW})) as start",
        )
        .selectExpr(
            "node",
            *(
                f"hashes[least(start + {slot}, size(hashes) - 1)] as h{slot}"
                for slot in slots
            ),
        )
        .groupBy("node")
        .agg(F.array(*bands).alias("bands"))
    )
