"""Inspect the plans a code block executed, including intermediate tables, via Spark's in-memory status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


@dataclass
class PlanInspector:
    store: JavaObject
    executions: list[JavaObject] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "\n".join(
            execution.physicalPlanDescription() for execution in self.executions
        )

    @property
    def job_count(self) -> int:
        return sum(execution.jobs().size() for execution in self.executions)

    def most_rows(self, operator: str, detail: str = "") -> int:
        """Return the maximum output row count among plan nodes matching `operator` and `detail` (see `row_counts`)."""
        return max(self.row_counts(operator, detail), default=0)

    def row_counts(
        self, operator: str, detail: str = "", measure: str = "number of output rows"
    ) -> list[int]:
        """Return the `measure` metric of each plan node with `operator` in its name and `detail` in its description."""
        counts = []
        for execution_id in (execution.executionId() for execution in self.executions):
            metric_values = {
                pair._1(): pair._2()
                for pair in _items(self.store.executionMetrics(execution_id).toSeq())
            }
            nodes = (
                node
                for node in _items(self.store.planGraph(execution_id).allNodes())
                if operator in node.name()
            )
            metrics = (
                metric
                for node in nodes
                if detail in node.desc()
                for metric in _items(node.metrics())
            )
            formatted_counts = (
                metric_values.get(m.accumulatorId(), "0")
                for m in metrics
                if m.name() == measure
            )
            counts += (int(count.replace(",", "")) for count in formatted_counts)
        return counts

    @property
    def largest_shuffle(self) -> int:
        """The maximum number of records written by a single shuffle."""
        return max(
            self.row_counts("Exchange", measure="shuffle records written"), default=0
        )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[PlanInspector]:
    """Capture the SQL executions in a `with` block. The inspector is only populated once the block exits."""
    plans = PlanInspector(spark._jsparkSession.sharedState().statusStore())

    def get_executions() -> dict[int, JavaObject]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId(): execution
            for execution in _items(plans.store.executionsList())
        }

    last_execution_id = max(get_executions(), default=-1)
    yield plans
    plans.executions = [
        execution
        for execution_id, execution in get_executions().items()
        if execution_id > last_execution_id
    ]


def last_batch_shuffle_counts(query: StreamingQuery) -> list[int]:
    """Return each shuffle's record count in the last micro-batch of a single-source query, from source to sink."""
    nodes = [query._jsq.streamingQuery().lastExecution().executedPlan()]
    while children := _items(nodes[0].children()):
        nodes.insert(0, *children)
    return [
        node.longMetric("shuffleRecordsWritten").value()
        for node in nodes
        if node.nodeName() == "Exchange"
    ]


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _items(scala_seq: JavaObject) -> list[JavaObject]:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]
