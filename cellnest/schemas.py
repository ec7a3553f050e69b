"""Declared schemas of the three source feeds and of the published event."""

from __future__ import annotations

from pyspark.sql import types as T

ACCOUNTS = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("active_ind", T.IntegerType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("source_sys", T.StringType()),
        T.StructField("account_start_date", T.TimestampType()),
        T.StructField("legal_title_1", T.StringType()),
        T.StructField("legal_title_2", T.StringType()),
        T.StructField("tax_id_type", T.StringType()),
        T.StructField("tax_id", T.StringType()),
        T.StructField("branch_code", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

PARTIES = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("party_id", T.StringType()),
        T.StructField("relation_type", T.StringType()),
        T.StructField("relation_start_date", T.TimestampType()),
    ]
)

PARTY_ADDRESS = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("party_id", T.StringType()),
        T.StructField("address_line_1", T.StringType()),
        T.StructField("address_line_2", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("country_of_address", T.StringType()),
        T.StructField("address_start_date", T.DateType()),
    ]
)

FEEDS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "parties": PARTIES,
    "party_address": PARTY_ADDRESS,
}

ADDRESS_FIELDS = [
    "address_line_1",
    "address_line_2",
    "city",
    "postal_code",
    "country_of_address",
    "address_start_date",
]

ACCOUNT_ATTRIBUTES = [f.name for f in ACCOUNTS.fields if f.name not in ("load_date", "account_id")]


def cell_type(value_type: T.DataType) -> T.StructType:
    """The change cell around a value type: operation, new value and old value."""
    return T.StructType(
        [
            T.StructField("operation", T.StringType()),
            T.StructField("newValue", value_type),
            T.StructField("oldValue", value_type),
        ]
    )


TITLE_LINE = T.StructType(
    [
        T.StructField("contractTitleLineType", T.StringType()),
        T.StructField("contractTitleLine", T.StringType()),
    ]
)
TAX_ID = T.StructType([T.StructField("taxIdType", T.StringType()), T.StructField("taxId", T.StringType())])
ADDRESS_VALUE = T.StructType(
    [
        T.StructField("addressLine1", T.StringType()),
        T.StructField("addressLine2", T.StringType()),
        T.StructField("addressCity", T.StringType()),
        T.StructField("addressPostalCode", T.StringType()),
        T.StructField("addressCountry", T.StringType()),
        T.StructField("addressStartDate", T.DateType()),
    ]
)
PARTY_ENTRY = T.StructType(
    [
        T.StructField("partyIdentifier", cell_type(T.StringType())),
        T.StructField("partyRelationshipType", cell_type(T.StringType())),
        T.StructField("partyRelationStartDateTime", cell_type(T.TimestampType())),
        T.StructField("partyAddress", cell_type(ADDRESS_VALUE)),
    ]
)


def event_schema(header_field: str = "eventHeader", id_field: str = "eventIdentifier") -> T.StructType:
    """Schema of one contract event: header, key list and payload."""
    header = T.StructType(
        [
            T.StructField(id_field, T.StringType()),
            T.StructField("eventType", T.StringType()),
            T.StructField("majorSchemaVersion", T.LongType()),
            T.StructField("minorSchemaVersion", T.LongType()),
            T.StructField("eventDateTime", T.StringType()),
        ]
    )
    keys = T.ArrayType(
        T.StructType([T.StructField("keyField", T.StringType()), T.StructField("keyValue", T.StringType())])
    )
    payload = T.StructType(
        [
            T.StructField("contractIdentifier", cell_type(T.StringType())),
            T.StructField("sourceSystemIdentifier", cell_type(T.StringType())),
            T.StructField("contactStartDateTime", cell_type(T.TimestampType())),
            T.StructField("contractTitle", cell_type(T.ArrayType(TITLE_LINE))),
            T.StructField("taxIdentifier", cell_type(TAX_ID)),
            T.StructField("contractBranchCode", cell_type(T.StringType())),
            T.StructField("contractCountry", cell_type(T.StringType())),
            T.StructField("partyRelations", T.ArrayType(PARTY_ENTRY)),
        ]
    )
    return T.StructType(
        [T.StructField(header_field, header), T.StructField("keys", keys), T.StructField("payload", payload)]
    )


EVENT = event_schema()
