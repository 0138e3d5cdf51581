"""Documents counted in flat token files, which hold nothing but ids and a separator after each document.

The files are read in blocks, each a range of bytes, so a file may have any
size. Each block is searched for separators at once; documents that cross
blocks are put together by a prefix scan over one short row for each block.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimvault.llm.store import stored
from dimvault.llm.tokens import END_OF_TEXT_ID, encoder, tokenizer_folder
from dimvault.session import shared_folder

#: Ids are 16-bit, little-endian.
ID_TYPE = "<u2"
BLOCK_IDS = 1 << 18
#: Bytes that one task reads, block after block.
TASK_BYTES = 64 << 20


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    if path.startswith("file:") or ":" not in path.split("/")[0]:
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(path.replace("s3a:", "s3:", 1), safe=":/@"))


def _read_ranges(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block in zip(batch["file"].to_pylist(), batch["block"].to_pylist()):
                system, path = _file_system(file)
                with system.open_input_file(path) as source:
                    ids = source.read_at(size, block * size)
                yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([block], pa.int64()), pa.array([ids], pa.binary())], ["file", "block", "ids"])

    return run


def read_token_files(spark: SparkSession, path: str, block_ids: int = BLOCK_IDS) -> DataFrame:
    """(file, block, ids): the raw files below ``path``, cut into blocks of ``block_ids`` ids. Empty files have none.

    Spark lists the files; each task then reads byte ranges only. A file that
    ends within an id can't be counted and fails the job.
    """
    size = block_ids * np.dtype(ID_TYPE).itemsize
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    tasks = (files.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + spark.sparkContext.defaultParallelism
    last = F.floor((F.col("length") - 1) / size)
    ranges = files.select(F.col("path").alias("file"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    return ranges.repartition(tasks).mapInArrow(_read_ranges(size), "file string, block long, ids binary")


def _write_ids(tokenizer: str, folder: str):
    """One flat file for each input partition; returned are the place and doc_id of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        # Each attempt writes a file of its own, under a hidden name until it is whole.
        file = f"part-{task.partitionId():05}.{task.taskAttemptId()}"
        system, path = _file_system(folder)
        at = 0
        with system.open_output_stream(f"{path}/_{file}", compression=None) as out:
            for batch in batches:
                starts = []
                for ids in encoder(tokenizer).encode(batch["text"].to_pylist(), special=False):
                    ids = np.append(np.frombuffer(ids, "<u4"), END_OF_TEXT_ID).astype(ID_TYPE)
                    out.write(ids.tobytes())
                    starts.append(at)
                    at += len(ids)
                columns = [pa.array([file] * len(starts), pa.string()), pa.array(starts, pa.int64()), batch["doc_id"]]
                yield pa.RecordBatch.from_arrays(columns, ["file", "start", "doc_id"])
        system.move(f"{path}/_{file}", f"{path}/{file}")

    return run


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Write all texts as flat token files below the new ``folder``; returns (file, start, doc_id), where each document lies.

    Null text is empty. ``folder`` must be one that the whole cluster shares. A
    task that ran twice leaves a second file, which no returned row names.
    """
    system, path = _file_system(folder)
    system.create_dir(path)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(texts.mapInArrow(_write_ids(tokenizer, folder), "file string, start long, doc_id long"))


def _separators(separator: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [np.frombuffer(ids or b"", ID_TYPE) for ids in batch["ids"].to_pylist()]
            ends = pa.array([np.flatnonzero(ids == separator) for ids in blocks], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch["file"], batch["block"], pa.array([len(ids) for ids in blocks], pa.int64()), ends], ["file", "block", "n_ids", "ends"]
            )

    return run


def count_tokens(blocks: DataFrame, separator: int = END_OF_TEXT_ID) -> DataFrame:
    """(file, block, number, start, n_tokens): every document of the files, in the block where it ends.

    ``number`` counts the documents that end in a block, from 0. ``start`` is
    the document's place in its file; ``n_tokens`` leaves the separator out.
    Ids after a file's last separator are a document too. Two separators in a
    row enclose an empty document. (file, block) must be unique.
    """
    found = stored(blocks.select("file", "block", "ids").mapInArrow(_separators(separator), "file string, block long, n_ids long, ends array<long>"))
    files = Window.partitionBy("file").orderBy("block")
    before = files.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    # The scan sees one short row for each block, however many documents end there.
    scan = found.select("file", "block", "n_ids", F.array_max("ends").alias("last"))
    scan = scan.withColumns({"base": F.coalesce(F.sum("n_ids").over(before), zero), "final": F.lead("block").over(files).isNull()})
    scan = scan.withColumn("open", F.coalesce(F.max(F.col("base") + F.col("last")).over(before) + 1, zero))
    placed = found.join(scan.select("file", "block", "base", "final", "open"), ["file", "block"])
    ends = F.transform("ends", lambda at: at + F.col("base"))
    placed = placed.select("file", "block", ends.alias("ends"), (F.col("base") + F.col("n_ids")).alias("until"), "final", "open")
    unended = F.col("final") & (F.coalesce(F.array_max("ends") + 1, F.col("open")) < F.col("until"))
    placed = placed.withColumn("ends", F.when(unended, F.array_append("ends", F.col("until"))).otherwise(F.col("ends")))
    starts = F.concat(F.array("open"), F.transform("ends", lambda at: at + 1))
    documents = F.transform(F.arrays_zip(F.col("ends").alias("end"), F.slice(starts, F.lit(1), F.size("ends")).alias("start")), lambda d: d)
    return placed.select("file", "block", F.posexplode(documents).alias("number", "document")).select(
        "file", "block", "number", F.col("document")["start"].alias("start"), (F.col("document")["end"] - F.col("document")["start"]).alias("n_tokens")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as flat token files and counted there."""
    files = f"{shared_folder(spark)}/llm/{uuid.uuid4().hex}"
    places = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_folder(), files)
    counts = count_tokens(read_token_files(spark, files)).withColumn("file", F.substring_index("file", "/", -1))
    return places.join(counts, ["file", "start"]).select("doc_id", F.substring_index("file", ".", 1).alias("file"), "start", "n_tokens")
