"""Source, output and trigger configuration for a streaming job."""

from pyspark.sql import DataFrame, SparkSession

from gradeloop.dataset import Dataset
from gradeloop.sources.tables import TOPIC_MESSAGES, Table
from gradeloop.sources.topics import open_topics
from gradeloop.streaming.stage import SubscriberStage
from gradeloop.workspace import resolve_output_folder


class StreamRun:
    """A single run of a streaming job, configured by the options common to all jobs.

    - `out_dir` holds checkpoints and output. Reuse the same folder to resume.
    - `topics` is `kafka://host:port` or a folder, to consume from and publish to. Without it a
      job consumes the dataset's message log and publishes to `out_dir/topics`.
    - `follow` keeps the job running on new input. Otherwise it stops when the input is drained.
    - `files_per_batch` splits a large dataset table into micro-batches, oldest files first, so
      progress is checkpointed incrementally. The files must have been written in row order.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        job_name: str,
        *,
        out_dir: str | None = None,
        topics: str | None = None,
        follow: bool = False,
        files_per_batch: int | None = None,
    ):
        self.data = Dataset(spark, data_dir)
        self.out = resolve_output_folder(spark, out_dir, job_name)
        self.topics = open_topics(spark, topics or f"{self.out}/topics")
        self.follow = follow
        self._live = topics is not None
        self._files_per_batch = files_per_batch
        self.sequenced = self.topics.sequenced or not self._live

    def stream(self, table: Table) -> DataFrame:
        """Read a dataset table as a streaming DataFrame."""
        return table.stream(self.data.spark, self.data.folder, self._files_per_batch)

    def consume(self, stage: SubscriberStage) -> None:
        """Run the stage on the messages from its subscribed topics."""
        source = (
            self.topics.stream(*stage.consumes)
            if self._live
            else self.stream(TOPIC_MESSAGES)
        )
        stage.run(source, follow=self.follow)
