"""The nine source entities: their columns, types, table names and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass

from tiergate.functions.money import MONEY_TYPE

# Order statuses that require a payment.
PAYABLE_STATUSES = ("completed", "shipped", "returned")


@dataclass(frozen=True)
class Field:
    """A business column with its raw type and an optional type to cast to during cleaning."""

    name: str
    raw_type: str
    cast_to: str | None = None
    normalized: bool = False

    @property
    def clean_type(self) -> str:
        return self.cast_to or self.raw_type


@dataclass(frozen=True)
class Feed:
    """Naming conventions for the tables and the two audit columns of a group of entities."""

    raw_table: str
    clean_table: str
    load_column: str
    lineage_column: str


MARKETPLACE_FEED = Feed("bronze_{}", "silver_{}", "_loaded_at", "_source_file")
ACCOUNTS_FEED = Feed("{}_raw", "stg_{}", "_ingested_at", "_source")


@dataclass(frozen=True)
class Entity:
    """A source record type. Its first field is its business key."""

    name: str
    feed: Feed
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def load_column(self) -> str:
        return self.feed.load_column

    @property
    def raw_table(self) -> str:
        return self.feed.raw_table.format(self.name)

    @property
    def clean_table(self) -> str:
        return self.feed.clean_table.format(self.name)

    @property
    def raw_schema(self) -> str:
        business_ddl = ", ".join(
            f"{field.name} {field.raw_type}" for field in self.fields
        )
        return f"{business_ddl}, {self.load_column} timestamp, {self.feed.lineage_column} string"

    @property
    def clean_schema(self) -> str:
        return ", ".join(f"{field.name} {field.clean_type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


COLLECTORS = Entity(
    "collectors",
    MARKETPLACE_FEED,
    (
        Field("collector_id", "bigint"),
        Field("handle", "string"),
        Field("email", "string"),
        Field("state", "string"),
        Field("signup_date", "string", "date"),
    ),
)
SHOPS = Entity(
    "shops",
    MARKETPLACE_FEED,
    (
        Field("shop_id", "bigint"),
        Field("shop_name", "string"),
        Field("city", "string"),
        Field("state", "string"),
    ),
)
CARDS = Entity(
    "cards",
    MARKETPLACE_FEED,
    (
        Field("card_id", "bigint"),
        Field("card_name", "string"),
        Field("set_name", "string"),
        Field("card_number", "string"),
        Field("rarity", "string"),
        Field("card_type", "string"),
        Field("market_price", "double", MONEY_TYPE),
    ),
)
ORDERS = Entity(
    "orders",
    MARKETPLACE_FEED,
    (
        Field("order_id", "bigint"),
        Field("collector_id", "bigint"),
        Field("shop_id", "bigint"),
        Field("order_ts", "string", "timestamp"),
        Field("amount", "double", MONEY_TYPE),
        Field("status", "string"),
    ),
)
ORDER_ITEMS = Entity(
    "order_items",
    MARKETPLACE_FEED,
    (
        Field("order_item_id", "bigint"),
        Field("order_id", "bigint"),
        Field("card_id", "bigint"),
        Field("quantity", "bigint", "int"),
        Field("condition", "string"),
    ),
)
PAYMENTS = Entity(
    "payments",
    MARKETPLACE_FEED,
    (
        Field("payment_id", "bigint"),
        Field("order_id", "bigint"),
        Field("method", "string"),
        Field("paid_amount", "double", MONEY_TYPE),
    ),
)
USERS = Entity(
    "users",
    ACCOUNTS_FEED,
    (
        Field("user_id", "bigint"),
        Field("user_name", "string"),
        Field("country", "string"),
        Field("verified", "boolean"),
        Field("signup_date", "string", "date"),
    ),
)
REVIEWS = Entity(
    "reviews",
    ACCOUNTS_FEED,
    (
        Field("review_id", "bigint"),
        Field("user_id", "bigint"),
        Field("rating", "string", "int"),
        Field("review_text", "string", normalized=True),
        Field("created_at", "string", "timestamp"),
    ),
)
TRANSACTIONS = Entity(
    "transactions",
    ACCOUNTS_FEED,
    (
        Field("transaction_id", "bigint"),
        Field("user_id", "bigint"),
        Field("transacted_at", "string", "timestamp"),
        Field("amount", "double", MONEY_TYPE),
        Field("currency", "string"),
    ),
)

MARKETPLACE = (COLLECTORS, SHOPS, CARDS, ORDERS, ORDER_ITEMS, PAYMENTS)
ACCOUNTS = (USERS, REVIEWS, TRANSACTIONS)
ENTITIES = {entity.name: entity for entity in MARKETPLACE + ACCOUNTS}


@dataclass(frozen=True)
class ForeignKey:
    """A child column that references the parent key of the same name. It is checked, never enforced."""

    child: Entity
    parent: Entity

    @property
    def column(self) -> str:
        return self.parent.key


FOREIGN_KEYS = (
    ForeignKey(ORDERS, COLLECTORS),
    ForeignKey(ORDERS, SHOPS),
    ForeignKey(ORDER_ITEMS, ORDERS),
    ForeignKey(ORDER_ITEMS, CARDS),
    ForeignKey(PAYMENTS, ORDERS),
)

# Entities with foreign keys (parents before their children), and the entities they reference.
CHILD_ENTITIES = tuple(dict.fromkeys(fk.child for fk in FOREIGN_KEYS))
PARENT_ENTITIES = tuple(dict.fromkeys(fk.parent for fk in FOREIGN_KEYS))


def get_parent_entities(child: Entity) -> list[Entity]:
    """Return the entities that `child` references through foreign keys."""
    return [fk.parent for fk in FOREIGN_KEYS if fk.child == child]
