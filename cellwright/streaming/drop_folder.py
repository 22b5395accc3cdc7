"""A watched drop folder: every sensor file is registered, published and archived once.

Files are one stream, so those that arrive while the job is stopped come first when it
goes on. A batch registers its files, publishes their lines, notes that in a journal,
and only then moves them to the archive. A batch that runs again after a stop goes on
after its last finished step; only a stop during the short step from publishing to the
journal can publish a batch's lines twice, which the ingest takes for repeated deliveries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellwright.operators.envelopes import parse_envelopes
from cellwright.operators.registry import read_registrations
from cellwright.plans.jobs import file_publish
from cellwright.session import ensure_settings, join_path
from cellwright.sources.lines import folder_root, read_line_folder
from cellwright.sources.tables import MESSAGE_SCHEMA
from cellwright.streaming.batches import BatchTable
from cellwright.streaming.tables import path_exists, read_or_empty


@dataclass
class FolderWatch:
    """Where files arrive and go. The archive must lie outside of the folder, in the same store.

    Move files into the folder when they are complete. A name is taken once: a later file
    needs another one. ``state`` holds the journal and the rejected lines.
    """

    folder: str
    archive: str
    registry: str
    state: str
    topic: str
    bootstrap_servers: str | None = None
    topic_folder: str | None = None

    @property
    def journal(self) -> BatchTable:
        return BatchTable(join_path(self.state, "published"), "filename string, batch_id bigint")

    def start(self, spark: SparkSession, checkpoint: str, trigger: dict | None = None,
              max_files: int = 1000) -> StreamingQuery:
        """Start watching; a batch takes up to ``max_files`` files, oldest first."""
        ensure_settings(spark)
        files = (spark.readStream.format("binaryFile").option("recursiveFileLookup", True)
                 .schema("path string, modificationTime timestamp, length long, content binary")
                 .option("maxFilesPerTrigger", max_files).load(self.folder).select("path"))
        return (files.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "30 seconds"})).start())

    def process_batch(self, files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        root = folder_root(spark, self.folder)
        # A batch that runs again may have moved some of its files already; the journal then has them all.
        if not self.journal.complete(spark, (0, batch_id)):
            names = [row.path.split(root, 1)[1] for row in files.collect()] + self._empty_files(spark, root)
            if names:
                listing, lines = read_line_folder(spark, self.folder, names)
                known = read_registrations(spark, self.registry).select("filename")
                file_publish(spark, listing, lines, self.registry, self.topic, self.bootstrap_servers,
                             self.topic_folder, join_path(self.state, "rejected_lines"),
                             register=listing.join(known, "filename", "left_anti"))
            self.journal.write(spark.createDataFrame([(name, batch_id) for name in names],
                                                     "filename string, batch_id bigint"), batch_id)
        path = spark._jvm.org.apache.hadoop.fs.Path
        store = path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())
        for row in self.journal.batch(spark, batch_id).collect():
            source, target = join_path(self.folder, row.filename), path(join_path(self.archive, row.filename))
            if path_exists(spark, source):
                store.mkdirs(target.getParent())
                if not store.rename(path(source), target):
                    raise OSError(f"could not move {source} to {target}")

    def _empty_files(self, spark: SparkSession, root: str) -> list[str]:
        """Empty files in the folder; they start a batch as others do, but Spark reads no row for them."""
        path = spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        found, names = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True), []
        while found.hasNext():
            status = found.next()
            if status.getLen() == 0:
                names.append(status.getPath().toUri().getPath().split(root, 1)[1])
        return names

    def report(self, spark: SparkSession) -> DataFrame:
        """Per file taken: its registrations and expected keys, its envelopes in the message folder, and
        whether it is in the archive and no longer in the folder."""
        taken = self.journal.read(spark).select("filename").distinct()
        registered = read_registrations(spark, self.registry).groupBy("filename").agg(
            F.count("*").alias("registrations"), F.max_by("expected", "manifest_version").alias("expected"))
        published = parse_envelopes(read_or_empty(spark, self.topic_folder, MESSAGE_SCHEMA)).groupBy(
            F.col("json_filename").alias("filename")).agg(F.count("*").alias("published"))
        moved = [(row.filename,) for row in taken.collect() if path_exists(spark, join_path(self.archive, row.filename))
                 and not path_exists(spark, join_path(self.folder, row.filename))]
        moved = spark.createDataFrame(moved, "filename string")
        return (taken.join(registered, "filename", "left").join(published, "filename", "left")
                .join(moved.withColumn("archived", F.lit(True)), "filename", "left")
                .fillna(0, ["registrations", "expected", "published"]).fillna(False, ["archived"]))
