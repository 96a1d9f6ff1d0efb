"""Allow and block lists for URLs, held as a sorted digest array.

A rule is a host and the start of a path, such as ``example.com/en/``. All rules together
form one file: their sorted 64-bit digests, followed by the rules themselves. Spark ships
the file to every executor once, where each Python worker maps it into memory, so a list of
many millions of rules costs no heap. Each batch of URLs is probed with one vectorised binary
search, and a hit counts only when the stored rule equals the probed string.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from orderlake.llm.columns import add_struct_fields, lower_ascii
from orderlake.sources.sinks import new_run_folder

VERDICT = StructType().add("rule", StringType()).add("verdict", StringType())


def encode_rules(rules: Iterable[tuple[str, str]]) -> bytes:
    """The list of (action, rule) as one digest file; the last action given for a rule holds.

    Layout: length of the header, header (JSON), digests (uint64, sorted), text offsets
    (uint64), texts. A text is the action's first letter followed by the rule.
    """
    by_rule = {rule: action for action, rule in rules}
    if bad := {a for a in by_rule.values() if a not in ("allow", "block")}:
        raise ValueError(f"unknown actions: {sorted(bad)}")
    if bad := [rule for rule in by_rule if "/" not in rule]:
        raise ValueError(f"rules without a path: {bad[:5]}")
    texts = sorted(
        (xxhash.xxh3_64_intdigest(rule), (action[0] + rule).encode("utf-8", "surrogatepass"))
        for rule, action in by_rule.items()
    )
    header = {
        "n": len(texts),
        "path_lengths": sorted({len(rule) - rule.index("/") for rule in by_rule}),
    }
    head = json.dumps(header).encode()
    head += b" " * (-len(head) % 8)
    digests = np.array([d for d, _ in texts], np.uint64)
    offsets = np.cumsum([0, *(len(t) for _, t in texts)], dtype=np.uint64)
    return b"".join(
        [struct.pack("<Q", len(head)), head, digests.tobytes(), offsets.tobytes(), *(t for _, t in texts)]
    )


class RuleIndex:
    """Read access to a digest file through a memory map."""

    def __init__(self, data: np.ndarray):
        size = int(data[:8].view(np.uint64)[0])
        header = json.loads(bytes(data[8 : 8 + size]))
        at, n = 8 + size, header["n"]
        self.path_lengths = header["path_lengths"]
        self.digests = data[at : at + 8 * n].view(np.uint64)
        self.offsets = data[at + 8 * n : at + 16 * n + 8].view(np.uint64)
        self.texts = data[at + 16 * n + 8 :]

    def _text(self, slot: int) -> str:
        start, end = int(self.offsets[slot]), int(self.offsets[slot + 1])
        return bytes(self.texts[start:end]).decode("utf-8", "surrogatepass")

    def find(self, keys: list[str]) -> list[str | None]:
        """For each key the stored text (action letter and rule), or None."""
        found: list[str | None] = [None] * len(keys)
        wanted = np.fromiter((xxhash.xxh3_64_intdigest(k.encode("utf-8", "surrogatepass")) for k in keys), np.uint64, len(keys))
        first = np.searchsorted(self.digests, wanted)
        inside = first < len(self.digests)
        inside[inside] = self.digests[first[inside]] == wanted[inside]
        for i in np.flatnonzero(inside):
            slot = int(first[i])
            while slot < len(self.digests) and self.digests[slot] == wanted[i]:
                text = self._text(slot)
                if text[1:] == keys[i]:
                    found[i] = text
                    break
                slot += 1
        return found

    def judge(self, hosts: Iterable[str], paths: Iterable[str]) -> list[tuple[str, str] | None]:
        """For each URL the (rule, action) of the longest rule that fits it, or None."""
        keys: list[str] = []
        owner: list[int] = []
        n = 0
        for host, path in zip(hosts, paths, strict=True):
            at = 0
            while host:
                for size in self.path_lengths:
                    if size <= len(path):
                        keys.append(host[at:] + path[:size])
                        owner.append(n)
                at = host.find(".", at) + 1
                if not at:
                    break
            n += 1
        best: list[tuple[str, str] | None] = [None] * n
        for i, text in zip(owner, self.find(keys), strict=True):
            if text and (best[i] is None or len(text) - 1 > len(best[i][0])):
                best[i] = (text[1:], "allow" if text[0] == "a" else "block")
        return best


def ship_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Write the digest file to the shared folder and hand it to every executor; its name."""
    name = f"url-rules-{uuid.uuid4().hex}.bin"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{new_run_folder(spark, 'url-rules')}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(bytearray(encode_rules(rules)))
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def filter_urls(
    urls: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", default: str = "allow"
) -> DataFrame:
    """``urls`` plus ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` holds (action, rule) with action ``allow`` or ``block``. A rule fits its host
    and all subdomains when the path of the URL starts with the path of the rule; the longest
    one wins. ``rule`` is NULL and ``verdict`` is ``default`` where none fits. The host is
    what follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; the path
    goes on up to ``?`` or ``#``. A URL that is NULL or has no ``://`` gets empty strings.
    """
    name = ship_rules(urls.sparkSession, rules)

    @F.pandas_udf(VERDICT)
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = RuleIndex(np.memmap(SparkFiles.get(name), np.uint8, "r"))
        for hosts, paths in batches:
            found = index.judge(hosts, paths)
            yield pd.DataFrame(
                {
                    "rule": [f and f[0] for f in found],
                    "verdict": [f[1] if f else default for f in found],
                },
                dtype=object,
            )

    link = F.col(f"`{url}`")
    start = F.locate("://", link)
    rest = F.when(start > 0, F.substring(link, start + 3, F.length(link))).otherwise("")
    rest = F.regexp_extract(rest, r"(?s)^[^?#]*", 0)
    host = F.substring_index(rest, "/", 1)
    parts = urls.withColumns(
        {
            "host": lower_ascii(host),
            "path": F.substring(rest, F.length(host) + 1, F.length(rest)),
        }
    )
    return add_struct_fields(parts, judge("host", "path"), VERDICT)
