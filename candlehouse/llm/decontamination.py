"""Find documents that hold a benchmark item, exactly or lightly edited.

Tasks index the items in blocks of bounded size, and store each index in the shared checkpoint
folder. One block at a time is loaded and searched for where the documents lie, so no frequent
passage can overload a task. With a single block no document is shuffled; with several, the stored
matches of the earlier ones are joined to the last pass.
"""

import math
from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.llm.arrays import text_chunks
from candlehouse.llm.edit_index import EditIndex
from candlehouse.llm.frames import Carried, let, with_fields
from candlehouse.llm.shared_files import create_file, new_folder, open_file
from candlehouse.sources.scratch import materialize, scratch_folder

_MATCHES = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))
_MATCHES_TYPE = "array<struct<item_id: long, distance: int>>"
_ITEM_BYTES = 256


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    edit_share: float = 0.2,
    recall: float = 0.99,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` (``item_id`` and ``distance``, by id) to each row.

    A document matches an item if any stretch of its whole ``text`` is within ``edit_share`` of the
    item's length in inserted, deleted or replaced words; case, spacing and ASCII punctuation are
    ignored. Every match is verified. Exact copies are always found, and those at the greatest
    distance with probability ``recall``. Items are indexed about ``block_bytes`` at a time.

    Null and empty texts match nothing, on either side. Repeated items count once, an item without
    an id is reported with a null one, and repeated documents get the same result. Without items
    nothing is contaminated; no documents give no rows.
    """
    if not (0 <= edit_share <= 0.3 and 0 < recall < 1):
        raise ValueError("edit_share must be from 0 to 0.3, and recall between 0 and 1")
    carried = Carried(docs, "text")
    rows, content = carried.rows, F.unhex(F.sha2("text", 256)).alias("content")
    searches = [
        *map(_search, _store_indexes(benchmark, edit_share, recall, block_bytes))
    ]
    *earlier_searches, last_search = searches or [F.array().cast(_MATCHES_TYPE)]

    def stored_matches(search: Column) -> DataFrame:
        return materialize(rows.select(content, F.explode(search).alias("match")))

    def verdict(matches: Column) -> Column:
        return F.struct(
            (F.size(matches) > 0).alias("contaminated"), matches.alias("matches")
        )

    earlier = F.array()
    if earlier_searches:
        found = reduce(DataFrame.union, map(stored_matches, earlier_searches)).groupBy(
            "content"
        )
        found = materialize(found.agg(F.collect_set("match").alias("earlier")))
        rows = rows.select("*", content).join(found, "content", "left")
        earlier = F.coalesce("earlier", earlier)
    matches = F.sort_array(F.concat(earlier, last_search))
    checked = with_fields(rows, let(matches, verdict), "text", "earlier")
    return carried.restore(checked, "contaminated", "matches")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """The rows in which ``find_contamination``, with these options, finds nothing, unchanged."""
    carried = Carried(docs, "text")
    checked = find_contamination(carried.rows, benchmark, **options)
    return carried.restore(checked.filter("NOT contaminated"))


def _store_indexes(
    benchmark: DataFrame, edit_share: float, recall: float, block_bytes: int
) -> list[str]:
    """Deal the distinct items into blocks. Returns each one's file, with its ids and its index."""
    items = Carried(benchmark, "item_id", "text").rows.filter("text IS NOT NULL")
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text") + _ITEM_BYTES)).first()[0]
    count = math.ceil((size or 1) / block_bytes)
    folder = new_folder(
        benchmark.sparkSession, scratch_folder(benchmark.sparkSession, "indexes")
    )

    def store(block: pa.Table) -> pa.Table:
        block = block.sort_by([("item_id", "ascending"), ("text", "ascending")])
        index = EditIndex(block["text"].combine_chunks(), edit_share, recall)
        location = f"{folder}/block-{block['block'][0].as_py()}"
        with create_file(location) as file, pa.CompressedOutputStream(
            file, "zstd"
        ) as stream:
            stream.write(cloudpickle.dumps((block["item_id"].to_pylist(), index)))
        return pa.table({"location": [location]})

    items = items.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    )
    blocks = items.repartition(count, "block").groupBy("block")
    return sorted(
        row.location for row in blocks.applyInArrow(store, "location string").collect()
    )


def _search(location: str) -> Column:
    """The matches of the ``text`` column in one stored block, which each task loads once."""
    loaded = []

    def search(texts: pa.Array) -> pa.Array:
        if not loaded:
            with open_file(location) as file, pa.CompressedInputStream(
                file, "zstd"
            ) as stream:
                loaded.extend(cloudpickle.loads(stream.read()))
        (ids, index), matches = loaded, []
        for chunk in text_chunks(texts):
            closest: dict[int, dict[int, int]] = defaultdict(dict)
            for text, item, distance in index.search(chunk):
                closest[text][item] = min(distance, closest[text].get(item, distance))
            for text in range(len(chunk)):
                matches.append(
                    [(ids[item], distance) for item, distance in closest[text].items()]
                )
        return pa.array(matches, _MATCHES)

    return F.arrow_udf(search, _MATCHES_TYPE)("text")
