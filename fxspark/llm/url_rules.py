"""Allow and block lists for urls as a memory-mapped array of sorted digests.

The list is compiled into one file: 64-bit xxhash digests in ascending order
and, beside them, the full rules. Spark hands the file to every executor, where
tasks map it into memory, so a list of many millions of entries is held once
per machine. A url's candidate rules are looked up by binary search for all
urls of a batch at once, and a found digest counts only if the stored rule is
the same string.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.tables import read_table
from fxspark.session import checkpoint_root

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def compile_rules(rules: dict[str, str]) -> bytes:
    """The digest file of ``rules``: host and path of each, to allow or block."""
    entries = sorted((xxhash.xxh64_intdigest(r), r.encode(), a == "block") for r, a in rules.items())
    offsets = np.cumsum([0, *(len(r) for _, r, _ in entries)], dtype=np.int64)
    return b"".join(
        [
            np.array([len(entries)], np.int64).tobytes(),
            np.array([e[0] for e in entries], np.uint64).tobytes(),
            offsets.tobytes(),
            np.array([e[2] for e in entries], np.uint8).tobytes(),
            *(e[1] for e in entries),
        ]
    )


class RuleIndex:
    """A compiled list, mapped from its file."""

    def __init__(self, path: str):
        raw = np.memmap(path, np.uint8, "r")
        n = int(raw[:8].view(np.int64)[0])
        self.digests = raw[8 : 8 + 8 * n].view(np.uint64)
        self.offsets = raw[8 + 8 * n : 16 + 16 * n].view(np.int64)
        self.blocks = raw[16 + 16 * n : 16 + 17 * n]
        self.strings = raw[16 + 17 * n :]

    def find(self, candidates: list[str]) -> np.ndarray:
        """The entry of each candidate, or -1."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, candidates), np.uint64, len(candidates))
        at, found = np.searchsorted(self.digests, digests), np.full(len(candidates), -1)
        for i in np.flatnonzero(at < len(self.digests)):
            entry, wanted = int(at[i]), candidates[i].encode()
            while entry < len(self.digests) and self.digests[entry] == digests[i]:
                if self.strings[self.offsets[entry] : self.offsets[entry + 1]].tobytes() == wanted:
                    found[i] = entry
                    break
                entry += 1
        return found


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to /, ? or #, with A to Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_rules(host: str, path: str, path_lengths: list[int]) -> Iterator[str]:
    """All rules that could fit: the host's suffixes with the path's prefixes."""
    labels = host.split(".")
    for i in range(len(labels)):
        suffix = ".".join(labels[i:])
        for n in path_lengths:
            if n <= len(path):
                yield suffix + path[:n]


def apply_rules(urls: DataFrame, rules: dict[str, str], default: str = "allow") -> DataFrame:
    """Add ``rule`` and ``verdict`` to rows with ``host`` and ``path``.

    A rule is a host and a path that starts with /. It fits that host and its
    subdomains for urls whose path starts with the rule's. The longest fitting
    rule wins, of equally long ones that with the longer host. Urls that no
    rule fits, empty hosts among them, get a null rule and the default.
    """
    spark = urls.sparkSession
    name = f"url-rules-{uuid.uuid4().hex}"
    _write_shared(spark, f"{checkpoint_root(spark)}/{name}", compile_rules(rules))
    path_lengths = sorted({len(r) - r.index("/") for r in rules})

    def judge(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = RuleIndex(SparkFiles.get(name))
        for batch in batches:
            each = [list(candidate_rules(h, p, path_lengths)) for h, p in zip(batch.host, batch.path, strict=True)]
            flat = [c for candidates in each for c in candidates]
            owner = np.repeat(np.arange(len(each)), [len(c) for c in each])
            found = index.find(flat)
            best: list[tuple[int, int, str, int] | None] = [None] * len(each)
            for i in np.flatnonzero(found >= 0):
                this = (len(flat[i]), flat[i].index("/"), flat[i], int(found[i]))
                best[owner[i]] = max(best[owner[i]] or this, this)
            batch["rule"] = [b[2] if b else None for b in best]
            batch["verdict"] = [("block" if index.blocks[b[3]] else "allow") if b else default for b in best]
            yield batch

    urls = urls.drop("rule", "verdict")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema)
    return urls.mapInPandas(judge, f"{fields}, rule string, verdict string")


def _write_shared(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a file to the shared folder and have Spark hand it to all executors."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(conf).create(target)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(path)


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = read_table(spark, tables_dir, "pages").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    )
    return apply_rules(pages, RULES)
