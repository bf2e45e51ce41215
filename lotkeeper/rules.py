"""Business constants and limits."""

from enum import StrEnum

# Values stored in the tables. Comparisons are case- and whitespace-sensitive.
ACTIVE = "activo"
INACTIVE = "inactivo"
STATUSES = (ACTIVE, INACTIVE)
PAYMENT_METHODS = ("efectivo", "tarjeta", "transferencia")
SALE = "venta"
PURCHASE = "compra"
ADJUSTMENT = "ajuste"
MOVEMENT_TYPES = (SALE, PURCHASE, ADJUSTMENT)

# Messages shown to shop staff: the low-stock alert, and sale request responses keyed by outcome.
ALERT_MESSAGE_TEMPLATE = (
    'Alerta: El producto "{name}" tiene bajo inventario. Stock actual: {quantity}'
)
RESPONSE_MESSAGES = {
    "not_found": "Producto no encontrado.",
    "insufficient": "No hay suficiente stock para procesar la venta.",
    "accepted": "Venta procesada correctamente.",
}

# A lot below LOW_STOCK_THRESHOLD units raises an alert. Absolute amounts must be below MONEY_LIMIT.
LOW_STOCK_THRESHOLD = 10
OBSOLETE_MONTHS = 6
MAX_TEXT_LENGTH = 255
MONEY_LIMIT = 100_000_000

# Direct sales arrive with their own ids. Sales created from requests get ids above this value, so
# they never collide with a late-arriving direct sale.
MAX_DIRECT_SALE_ID = 10**18


class Mode(StrEnum):
    """The rule set applied to sale requests, report weeks and the monthly cleanup.

    ``INTENDED`` is the default. ``LITERAL`` produces figures that reconcile with legacy records: a
    request is deducted from stock twice, a week runs from Sunday to the first instant of Saturday,
    and one blocked product aborts the entire cleanup.
    """

    INTENDED = "intended"
    LITERAL = "literal"
