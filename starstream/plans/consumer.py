"""Batch consumers for the change log that persist progress and guardrail state across restarts."""

import uuid
from abc import ABC, abstractmethod
from collections import Counter
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starstream.functions import money
from starstream.model import ARRIVAL_DAY, MESSAGE_COLUMNS, MESSAGE_ID, TableSpec
from starstream.operators import guardrails, mapping
from starstream.operators.rows import extend
from starstream.plans import load
from starstream.session import run_concurrently
from starstream.settings import LoadSettings, require_whole_number
from starstream.sources.files import VersionedJsonStore
from starstream.sources.offsets import ConsumedOffsets
from starstream.sources.table import Table
from starstream.sources.warehouse import Warehouse

PAYMENT_VERDICTS = TableSpec(
    name="payment_verdicts",
    columns={
        **MESSAGE_COLUMNS,
        "payment_id": "string",
        **dict.fromkeys(("amount_cents", "order_total_cents"), "bigint"),
        **dict.fromkeys(
            ("customer_known", "passes_deferred", "passes_strict"), "boolean"
        ),
        "arrival_day": "date",
    },
    key=MESSAGE_ID,
    partition_by=("arrival_day",),
)


@dataclass(frozen=True)
class ConsumerProgress:
    """A consumer's checkpoint and its cumulative metrics since the first batch.

    ``journal`` identifies the journal entry of the latest batch, which is ``pending`` until all of
    its writes have completed.
    """

    batch: int = 0
    journal: str | None = None
    pending: bool = False
    counters: dict[str, dict[str, int]] = field(default_factory=dict)
    write_latency_seconds: dict[str, float] = field(default_factory=dict)

    def totals(self) -> dict[str, Any]:
        """Return the batch number, counters and write latencies for monitoring."""
        return {
            name: vars(self)[name]
            for name in ("batch", "counters", "write_latency_seconds")
        }


class JournalEntry:
    """Named staging tables that hold one batch's results before they are applied."""

    def __init__(self, spark: SparkSession, folder: str, entry_name: str):
        self._spark = spark
        self._folder = folder
        self._entry = entry_name
        self._stored: dict[str, DataFrame] = {}

    def store(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self._folder}/{name}/{self._entry}"
        df.write.parquet(path)
        self._stored[name] = self._spark.read.schema(df.schema).parquet(path)
        return self._stored[name]

    def read(self, name: str) -> DataFrame:
        if name in self._stored:
            return self._stored[name]
        return self._spark.read.parquet(f"{self._folder}/{name}/{self._entry}")


class Consumer(ABC):
    """Processes each log message exactly once, despite late arrivals, duplicates and restarts.

    Each batch is first staged in a journal. All writes are derived from the journal and are
    idempotent, and progress is committed only after they all complete. An interrupted batch is
    finished before the next one starts.
    """

    def __init__(self, warehouse: Warehouse, job: str):
        self.warehouse = warehouse
        self.job = job
        self.folder = warehouse.job_folder(job)
        self._spark = warehouse.spark
        self._journal = f"{self.folder}/journal"
        self._progress = VersionedJsonStore(self._spark, f"{self.folder}/progress")
        self._offsets = ConsumedOffsets(self._spark, f"{self.folder}/offsets")

    @abstractmethod
    def prepare(self, new_messages: DataFrame, entry: JournalEntry) -> None:
        """Stage a batch in the journal, including at least its deduplicated ``messages``."""

    @abstractmethod
    def apply(
        self, entry: JournalEntry, pending_progress: ConsumerProgress
    ) -> ConsumerProgress:
        """Apply a staged batch idempotently and return the progress with updated totals."""

    def progress(self) -> ConsumerProgress:
        return ConsumerProgress(**self._progress.read(self._progress.last_number()))

    def consume(self, log: DataFrame, max_messages: int = 0) -> ConsumerProgress:
        """Process up to ``max_messages`` unconsumed messages as one batch; 0 means no limit."""
        require_whole_number("max_messages", max_messages)
        progress = self.progress()
        if progress.pending:
            progress = self._finish(progress, self._entry(progress))
        new_messages = self._offsets.without(log)
        if max_messages:
            new_messages = load.take_first_messages(new_messages, max_messages)

        batch_number = progress.batch + 1
        entry_name = f"batch={batch_number}/attempt=a{uuid.uuid4().hex}"
        pending_progress = replace(
            progress, batch=batch_number, journal=entry_name, pending=True
        )
        entry = self._entry(pending_progress)
        self.prepare(new_messages, entry)
        return self._finish(self._save(pending_progress), entry)

    def journalled(self, name: str) -> DataFrame:
        """Read a journal table across all committed batches, with a ``batch`` number column."""
        committed_versions = range(2, self._progress.last_number() + 1, 2)
        if not committed_versions:
            raise LookupError(f"job {self.job!r} has not finished a batch yet")
        folder = f"{self._journal}/{name}"
        paths = (
            f"{folder}/{self._progress.read(version)['journal']}"
            for version in committed_versions
        )
        return (
            self._spark.read.option("basePath", folder).parquet(*paths).drop("attempt")
        )

    def _entry(self, progress: ConsumerProgress) -> JournalEntry:
        return JournalEntry(self._spark, self._journal, progress.journal)

    def _save(self, progress: ConsumerProgress) -> ConsumerProgress:
        """Write a checkpoint. Each batch has an odd version when pending and an even one on commit."""
        self._progress.write(2 * progress.batch - progress.pending, asdict(progress))
        return progress

    def _finish(
        self, pending_progress: ConsumerProgress, entry: JournalEntry
    ) -> ConsumerProgress:
        tasks = {
            "applied": partial(self.apply, entry, pending_progress),
            "offsets": partial(self._offsets.record, entry.read("messages")),
        }
        return self._save(
            replace(run_concurrently(self._spark, tasks)["applied"], pending=False)
        )


class GuardrailConsumer(Consumer):
    """A consumer that validates subscribed messages and checks payments against guardrail state.

    State is kept in a bucketed table rather than in per-key streaming state, so that a batch runs
    the same plan as the one-off load and a hot order key is still spread over many tasks. A batch
    reads and overwrites only the buckets for its own items, orders and customers. Out-of-order
    messages are applied in delivery order.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        settings: LoadSettings = LoadSettings(),
        job: str = "live",
    ):
        super().__init__(warehouse, job)
        self.settings = settings
        self.knowledge = Table(
            self._spark, f"{self.folder}/knowledge", guardrails.GUARDRAIL_STATE
        )

    @abstractmethod
    def write(self, validated: DataFrame, payment_results: DataFrame) -> list[float]:
        """Write a batch's results idempotently and return the duration of each write in seconds."""

    def consume(self, log: DataFrame, max_messages: int = 0) -> ConsumerProgress:
        return super().consume(
            load.filter_subscribed_topics(log, self.settings), max_messages
        )

    def messages(self) -> DataFrame:
        """Return all consumed messages with their validation outcome and ``batch`` number."""
        return guardrails.merge_payment_results(
            self.journalled("messages"), self.journalled("verdicts")
        )

    def prepare(self, new_messages: DataFrame, entry: JournalEntry) -> None:
        validated = load.deduplicate_messages(
            load.validate_messages(new_messages, self.settings)
        )
        validated = entry.store("messages", validated)
        prior_state = None
        if self.knowledge.exists():
            state_keys = guardrails.get_required_state_keys(validated)
            matched_state = self.knowledge.read(touching=state_keys).join(
                state_keys, state_keys.columns, "left_semi"
            )
            prior_state = entry.store("recalled", matched_state)
        payment_results = guardrails.apply_payment_guardrails(
            validated,
            self.settings,
            prior_state,
            store=partial(entry.store, "order_changes"),
        )
        entry.store("verdicts", payment_results)

    def apply(
        self, entry: JournalEntry, pending_progress: ConsumerProgress
    ) -> ConsumerProgress:
        validated = entry.read("messages")
        payment_results = entry.read("verdicts")
        messages = guardrails.merge_payment_results(validated, payment_results)
        state_updates = guardrails.build_state_updates(
            validated, entry.read("order_changes")
        )
        update_state = partial(
            guardrails.apply_state_updates,
            news=state_updates,
            batch=pending_progress.batch,
        )
        task_results = run_concurrently(
            self._spark,
            {
                "seconds": partial(self.write, validated, payment_results),
                "knowledge": partial(
                    self.knowledge.transform, update_state, touching=state_updates
                ),
                "counters": partial(load.collect_counters, messages),
            },
        )
        counters = {
            name: Counter(totals) for name, totals in pending_progress.counters.items()
        }
        for name, totals in task_results["counters"].items():
            counters.setdefault(name, Counter()).update(totals)
        latency = load.summarize_latencies(
            task_results["seconds"], pending_progress.write_latency_seconds
        )
        return replace(
            pending_progress,
            counters={name: dict(totals) for name, totals in counters.items()},
            write_latency_seconds=latency,
        )


class ServingTableConsumer(GuardrailConsumer):
    """A consumer that keeps the serving tables and the dead-letter queue up to date."""

    def write(self, validated: DataFrame, payment_results: DataFrame) -> list[float]:
        messages = guardrails.merge_payment_results(validated, payment_results)
        return load.write_messages(messages, self.warehouse, self.settings)


class ShadowPaymentConsumer(GuardrailConsumer):
    """A consumer that only records whether each valid payment passes in deferred and strict mode.

    It loads no serving tables. Run it alongside the live load to see what strict mode would reject.
    """

    def __init__(self, warehouse: Warehouse, settings: LoadSettings = LoadSettings()):
        mappings = (mapping.CUSTOMERS, mapping.ORDER_ITEMS, mapping.PAYMENTS)
        strict_settings = replace(settings, reference_mode="strict", mappings=mappings)
        super().__init__(warehouse, strict_settings, job=PAYMENT_VERDICTS.name)

    def write(self, validated: DataFrame, payment_results: DataFrame) -> list[float]:
        shadow_results = extend(
            payment_results,
            order_total_cents=money.as_cents("order_total_cents"),
            passes_deferred=f"NOT {guardrails.is_overpaid_sql(self.settings.overpay_tolerance_cents)}",
            passes_strict="stage = 'write'",
            arrival_day=ARRIVAL_DAY,
        )
        return [
            load.time_write(
                partial(self.warehouse.table(PAYMENT_VERDICTS).upsert, shadow_results)
            )
        ]
