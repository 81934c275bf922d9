"""Declarative description of the dataset.

One frozen spec drives typing, the data-quality rules, the publisher and the
property-graph binding, so those parts work for any table set that is
described the same way. Column order matters: the key comes first and
``insertInto`` is positional.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[tuple[str, str], ...]
    label: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class Relationship:
    """Directed edge type backed by two columns of one table.

    ``home`` names the endpoint whose vertex is the backing row itself
    ("src" or "dst"); an edge row and that vertex row are the same entity.
    """

    name: str
    src_label: str
    dst_label: str
    table: str
    src_column: str
    dst_column: str
    home: str


SUPPLIERS = TableSpec(
    "suppliers",
    "supplierId",
    (("supplierId", "string"), ("supplierName", "string"), ("leadTimeDays", "bigint")),
    "Suppliers",
)
PRODUCTS = TableSpec(
    "products",
    "productId",
    (("productId", "string"), ("supplierId", "string"), ("productName", "string")),
    "Products",
)
INVENTORY = TableSpec(
    "inventory",
    "inventoryId",
    (
        ("inventoryId", "string"),
        ("productId", "string"),
        ("warehouseId", "string"),
        ("onHandQty", "bigint"),
        ("snapshotAt", "timestamp"),
    ),
    "InventoryItems",
)
SALES_ORDERS = TableSpec(
    "sales_orders",
    "orderId",
    (("orderId", "string"), ("status", "string"), ("dueAt", "timestamp")),
    "SalesOrders",
)
ORDER_LINES = TableSpec(
    "order_lines",
    "orderLineId",
    (
        ("orderLineId", "string"),
        ("orderId", "string"),
        ("productId", "string"),
        ("requestedQty", "bigint"),
        ("allocatedQty", "bigint"),
        ("shortageQty", "bigint"),
    ),
    "OrderLines",
)
RECEIPTS = TableSpec(
    "receipts",
    "receiptId",
    (
        ("receiptId", "bigint"),
        ("orderLineId", "string"),
        ("qty", "bigint"),
        ("receivedAt", "string"),
        ("loadedAt", "timestamp"),
    ),
)

# Allocations counted again after the receipts feed was worked off.
LINE_ALLOCATIONS = TableSpec("line_allocations", "orderLineId", (("orderLineId", "string"), ("allocatedQty", "bigint")))
# Units per day that open orders are expected to ask of a product.
DEMAND_RATES = TableSpec("demand_rates", "productId", (("productId", "string"), ("unitsPerDay", "bigint")))

TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (SUPPLIERS, PRODUCTS, INVENTORY, SALES_ORDERS, ORDER_LINES, RECEIPTS, LINE_ALLOCATIONS, DEMAND_RATES)
}

# The five tables that make up a published dataset, in publishing order.
DATASET_TABLES: tuple[str, ...] = ("suppliers", "products", "inventory", "sales_orders", "order_lines")
# Everything that arrives raw, including the receipts feed.
RAW_TABLES: tuple[str, ...] = DATASET_TABLES + ("receipts",)

FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("products", "supplierId", "suppliers", "supplierId"),
    ForeignKey("inventory", "productId", "products", "productId"),
    ForeignKey("order_lines", "orderId", "sales_orders", "orderId"),
    ForeignKey("order_lines", "productId", "products", "productId"),
)

RELATIONSHIPS: dict[str, Relationship] = {
    r.name: r
    for r in (
        Relationship("supplies", "Suppliers", "Products", "products", "supplierId", "productId", "dst"),
        Relationship("has_inventory", "Products", "InventoryItems", "inventory", "productId", "inventoryId", "dst"),
        Relationship("contains_line", "SalesOrders", "OrderLines", "order_lines", "orderId", "orderLineId", "dst"),
        Relationship("refers_to", "OrderLines", "Products", "order_lines", "orderLineId", "productId", "src"),
    )
}

LABELS: dict[str, TableSpec] = {t.label: t for t in TABLES.values() if t.label}

# The status value that marks an order as open; compared exactly.
OPEN_STATUS = "Open"
