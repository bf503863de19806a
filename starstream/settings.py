"""Load configuration: subscribed topics, table mappings and validation settings."""

from dataclasses import dataclass

from starstream.operators.mapping import STAR_MAPPINGS, TableMapping

TOPIC_PREFIX = "cdc.prod.shop"
PAYMENTS_TOPIC = f"{TOPIC_PREFIX}.mysql.billing.payments"
INVOICES_TOPIC = f"{TOPIC_PREFIX}.mysql.billing.invoices"
SUPPLIERS_TOPIC = f"{TOPIC_PREFIX}.oracle.ERP.SUPPLIERS"

# The topics that feed the star schema.
SUBSCRIBED_TOPICS = (
    f"{TOPIC_PREFIX}.postgres.public.customers",
    f"{TOPIC_PREFIX}.postgres.public.order_items",
    f"{TOPIC_PREFIX}.postgres.public.products",
    f"{TOPIC_PREFIX}.postgres.public.stock_movements",
    PAYMENTS_TOPIC,
    f"{TOPIC_PREFIX}.mysql.billing.refunds",
    f"{TOPIC_PREFIX}.oracle.ERP.PRODUCTS",
    f"{TOPIC_PREFIX}.oracle.ERP.STOCK_MOVEMENTS",
    f"{TOPIC_PREFIX}.mongo.engagement.support_tickets",
)
REFERENCE_MODES = ("deferred", "strict")


def require_whole_number(name: str, value: int, minimum: int = 0) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
        raise ValueError(
            f"{name} must be a whole number of at least {minimum}, not {value!r}"
        )


@dataclass(frozen=True, kw_only=True)
class LoadSettings:
    """Load settings, validated on construction.

    A payment may arrive before its order because the two come from different databases.
    ``deferred`` mode accepts it; ``strict`` mode requires its order and customer to already exist.
    Dead letters include the message key and value only when ``keep_payloads`` is set.
    """

    topics: tuple[str, ...] = SUBSCRIBED_TOPICS
    mappings: tuple[TableMapping, ...] = STAR_MAPPINGS
    max_payment_cents: int = 10_000_000
    overpay_tolerance_cents: int = 0
    reference_mode: str = "deferred"
    keep_payloads: bool = False

    def __post_init__(self) -> None:
        if (
            isinstance(self.topics, str)
            or not self.topics
            or not all(map(str.strip, self.topics))
        ):
            raise ValueError("topics must be a list of one or more topic names")
        if not self.mappings:
            raise ValueError("a load needs at least one mapping")
        require_whole_number("max_payment_cents", self.max_payment_cents)
        require_whole_number("overpay_tolerance_cents", self.overpay_tolerance_cents)
        if self.reference_mode not in REFERENCE_MODES:
            raise ValueError(
                f"reference_mode must be one of {', '.join(REFERENCE_MODES)}"
            )

    @property
    def is_strict(self) -> bool:
        return self.reference_mode == "strict"
