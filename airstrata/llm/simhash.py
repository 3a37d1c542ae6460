"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from airstrata.functions.sql import aggregate
from airstrata.limits import task_count
from airstrata.llm.components import connected_components
from airstrata.llm.documents import KEY, repeat, select_texts
from airstrata.llm.hamming import BITS, find_hamming_edges
from airstrata.operators.joins import join_lookup, measure
from airstrata.storage.checkpoints import checkpoint_with_metrics

_HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a bigint SimHash ``fingerprint`` for each row."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch.select(KEY).append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    return select_texts(docs, "binary").mapInArrow(
        hash_batches, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the smallest
    id in the group), ``group_size`` and ``is_first`` (whether the document is the group's representative). Texts
    are read once and never shuffled, and fingerprints are deduplicated before the search.

    Null, empty and blank texts have fingerprint 0 and are matched like any other text. Long texts are not
    truncated. Duplicate rows are preserved. Null ids sort last, so ``component_id`` is null only if every id in
    the group is null. Ties are broken by ``text_hash``. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints, metrics = checkpoint_with_metrics(
        compute_fingerprints(docs, shingle_words), count="count(1)"
    )
    n_tasks = task_count(fingerprints, metrics["count"])
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash)"
    unique_fingerprints = aggregate(
        fingerprints, ["fingerprint"], f"min({sort_key}) AS first", "count(1) AS size"
    )
    nodes, metrics = checkpoint_with_metrics(
        unique_fingerprints.repartition(n_tasks), count="count(1)"
    )

    roots = connected_components(
        find_hamming_edges(nodes.select("fingerprint"), metrics["count"], max_distance)
    )
    labelled_nodes = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled_nodes = labelled_nodes.selectExpr(
        "fingerprint", "first", "size", "coalesce(root, fingerprint) AS root"
    )
    groups = aggregate(
        labelled_nodes, ["root"], "min(first) AS first", "sum(size) AS size"
    ).where("size > 1")
    members = join_lookup(
        labelled_nodes.select("fingerprint", "root"),
        measure(groups.coalesce(n_tasks)),
        ["root"],
    )
    return join_lookup(
        fingerprints,
        measure(members.drop("root").coalesce(n_tasks)),
        ["fingerprint"],
        "left",
    ).selectExpr(
        *KEY,
        "fingerprint",
        "if(first IS NULL, doc_id, first.doc_id) AS component_id",
        "coalesce(size, 1) AS group_size",
        f"first IS NULL OR first <=> {sort_key} AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the representative row of each group from ``near_duplicate_groups``, preserving all input columns.

    If the representative row has exact duplicates, only one copy is kept.
    """
    groups = near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    counts = aggregate(
        groups.where("group_size > 1"),
        KEY,
        "count(1) AS present",
        "bigint(max(is_first)) AS wanted",
    )
    return repeat(docs, counts)
