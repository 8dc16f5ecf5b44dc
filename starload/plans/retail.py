"""The retail star schema: ten source feeds, nine dimension and bridge
tables, one sales fact, and four archived hierarchy tables.

Column names, types, text limits and key formulas follow the source views
and warehouse tables the loads were written against; the header names of
two feeds differ from their staging names on purpose (binding is by
position).
"""

from __future__ import annotations

from starload.spec import FeedSpec, KeyRule, TableSpec

AUDIT = ("REC_START_TS", "REC_END_TS", "REC_CLOSE_FLG")

# ---------------------------------------------------------------------------
# Feeds: source view name, CSV header (source names), staging columns.
# ---------------------------------------------------------------------------

LOCATION = FeedSpec(
    "V_LOCATION_TR",
    ("LOC_ID", "LOC_NAME", "LOC_DESC", "LOC_IS_ACTIVE_FLG", "LOC_START_DATE", "LOC_IS_OPEN"),
    (
        ("LOC_ID", "bigint"),
        ("LOC_NAME", "string"),
        ("LOC_DESC", "string"),
        ("LOC_IS_ACTIVE", "boolean"),
        ("LOC_START_DATE", "timestamp_ntz"),
        ("LOC_IS_OPEN", "boolean"),
    ),
    (("LOC_NAME", 40), ("LOC_DESC", 40)),
)
REGION = FeedSpec(
    "V_REGION_TR", ("REGION_ID", "REGION_DESC"), (("REGION_ID", "bigint"), ("REGION_DESC", "string")),
    (("REGION_DESC", 40),),
)
DISTRICT = FeedSpec(
    "V_DISTRICT_TR", ("DISTRICT_ID", "DISTRICT_DESC"), (("DISTRICT_ID", "bigint"), ("DISTRICT_DESC", "string")),
    (("DISTRICT_DESC", 40),),
)
CHANNEL = FeedSpec(
    "V_CHANNEL_TR", ("CHANNEL_ID", "CHANNEL_DESC"), (("CHANNEL_ID", "bigint"), ("CHANNEL_DESC", "string")),
    (("CHANNEL_DESC", 40),),
)
AREA = FeedSpec(
    "V_AREA_TR",
    ("LOC_ID", "AREA_ID", "AREA_DESC", "AREA_IS_ACTIVE_FLG"),
    (("LOC_ID", "bigint"), ("AREA_ID", "bigint"), ("AREA_DESC", "string"), ("AREA_IS_ACTIVE_FLG", "boolean")),
    (("AREA_DESC", 40),),
)
ORG_LOC = FeedSpec(
    "V_ORG_LOC",
    ("LOC_ID", "ORG_ID", "ORG_DESC", "ORG_IS_ACTIVE_FLAG"),
    (("LOC_ID", "bigint"), ("ORG_ID", "bigint"), ("ORG_DESC", "string"), ("ORG_IS_ACTIVE_FLAG", "boolean")),
    (("ORG_DESC", 40),),
)
REGION_LOC = FeedSpec(
    "V_REGION_LOC", ("LOC_ID", "REGION_ID"), (("LOC_ID", "bigint"), ("REGION_ID", "bigint"))
)
DISTRICT_LOC = FeedSpec(
    "V_DISTRICT_LOC", ("LOC_ID", "DISTRICT_ID"), (("LOC_ID", "bigint"), ("DISTRICT_ID", "bigint"))
)
CHANNEL_LOC = FeedSpec(
    "V_CHANNEL_LOC", ("LOC_ID", "CHANNEL_ID"), (("LOC_ID", "bigint"), ("CHANNEL_ID", "bigint"))
)
SALES = FeedSpec(
    "V_SALES_TXN_DAY",
    (
        "TXN_DT", "BUSINESS_DT", "TXN_ID", "ITEM_ID", "LOC_ID", "TXN_TYP",
        "SALES_AMOUNT", "SALES_QUANTITY", "SALES_COST", "SALES_DISCOUNT",
    ),
    (
        ("TXN_DT", "timestamp_ntz"),
        ("BUSINESS_DT", "timestamp_ntz"),
        ("TXN_ID", "bigint"),
        ("ITEM_ID", "bigint"),
        ("LOC_ID", "bigint"),
        ("TXN_TYP", "string"),
        ("SALES_AMOUNT", "double"),
        ("SALES_QUANTITY", "bigint"),
        ("SALES_COST", "double"),
        ("SALES_DISCOUNT", "double"),
    ),
    (("TXN_TYP", 5),),
    rounded=("SALES_QUANTITY",),
)

FEEDS = {
    "location": LOCATION,
    "region": REGION,
    "district": DISTRICT,
    "channel": CHANNEL,
    "area": AREA,
    "org_loc": ORG_LOC,
    "region_loc": REGION_LOC,
    "district_loc": DISTRICT_LOC,
    "channel_loc": CHANNEL_LOC,
    "sales": SALES,
}


# ---------------------------------------------------------------------------
# Targets.
# ---------------------------------------------------------------------------


def _dimension(name, key, data, match, tracked):
    return TableSpec(
        name=name,
        data=data,
        match_on=(match,),
        tracked=tracked,
        keys=(KeyRule(key, match),),
        layout=(key,) + tuple(c for c, _ in data) + AUDIT,
    )


DWH_LOCATION_LU = _dimension(
    "DWH_LOCATION_LU",
    "LOC_KEY",
    LOCATION.columns,
    "LOC_ID",
    ("LOC_NAME", "LOC_DESC", "LOC_IS_ACTIVE", "LOC_IS_OPEN", "LOC_START_DATE"),
)
DWH_REGION_LU = _dimension("DWH_REGION_LU", "REGION_KEY", REGION.columns, "REGION_ID", ("REGION_DESC",))
DWH_DISTRICT_LU = _dimension("DWH_DISTRICT_LU", "DISTRICT_KEY", DISTRICT.columns, "DISTRICT_ID", ("DISTRICT_DESC",))
DWH_CHANNEL_LU = _dimension("DWH_CHANNEL_LU", "CHANNEL_KEY", CHANNEL.columns, "CHANNEL_ID", ("CHANNEL_DESC",))
DWH_AREA_LU = _dimension(
    "DWH_AREA_LU", "AREA_KEY", AREA.columns, "AREA_ID", ("LOC_ID", "AREA_DESC", "AREA_IS_ACTIVE_FLG")
)
DWH_ORG_LOC_LU = _dimension(
    "DWH_ORG_LOC_LU",
    "ORG_KEY",
    (("LOC_ID", "bigint"), ("ORG_ID", "bigint"), ("ORG_DESC", "string"), ("ORG_IS_ACTIVE_FLG", "boolean")),
    "ORG_ID",
    ("LOC_ID", "ORG_DESC", "ORG_IS_ACTIVE_FLG"),
)
DWH_REGION_LOC_LU = _dimension("DWH_REGION_LOC_LU", "REGION_LOC_KEY", REGION_LOC.columns, "REGION_ID", ("LOC_ID",))
DWH_DISTRICT_LOC_LU = _dimension(
    "DWH_DISTRICT_LOC_LU", "DISTRICT_LOC_KEY", DISTRICT_LOC.columns, "DISTRICT_ID", ("LOC_ID",)
)
DWH_CHANNEL_LOC_LU = _dimension(
    "DWH_CHANNEL_LOC_LU", "CHANNEL_LOC_KEY", CHANNEL_LOC.columns, "CHANNEL_ID", ("LOC_ID",)
)

SALES_TRACKED = (
    "TXN_DT", "BUSINESS_DT", "LOC_ID", "TXN_TYP", "SALES_AMOUNT", "SALES_QUANTITY", "SALES_COST", "SALES_DISCOUNT",
)
DWH_SALES_TXN_MASTER = TableSpec(
    name="DWH_SALES_TXN_MASTER",
    data=(
        ("TXN_DT", "timestamp_ntz"),
        ("BUSINESS_DT", "timestamp_ntz"),
        ("TXN_ID", "bigint"),
        ("ITEM_ID", "bigint"),
        ("LOC_ID", "bigint"),
        ("TXN_TYP", "string"),
        ("SALES_AMOUNT", "double"),
        ("SALES_QUANTITY", "double"),
        ("SALES_COST", "double"),
        ("SALES_DISCOUNT", "double"),
    ),
    match_on=("TXN_ID", "ITEM_ID"),
    tracked=SALES_TRACKED,
    keys=(
        KeyRule("TXN_KEY", "TXN_ID"),
        KeyRule("TXN_LINE_ITEM_KEY", "ITEM_ID", dense=True),
        KeyRule("LOC_KEY", "LOC_ID"),
    ),
    layout=(
        "TXN_DT", "BUSINESS_DT", "DAY_KEY", "TXN_ID", "TXN_KEY", "ITEM_ID", "TXN_LINE_ITEM_KEY", "LOC_ID", "LOC_KEY",
        "TXN_TYP", "SALES_AMOUNT", "SALES_QUANTITY", "SALES_COST", "SALES_DISCOUNT",
    ),
    flag=None,
    close_missing=False,
    concat_match=True,
    derived=(("DAY_KEY", "TXN_DT"),),
)

# (feed, target) of the ten daily loads, in launch order.
LOADS = {
    "location": (LOCATION, DWH_LOCATION_LU),
    "region": (REGION, DWH_REGION_LU),
    "district": (DISTRICT, DWH_DISTRICT_LU),
    "channel": (CHANNEL, DWH_CHANNEL_LU),
    "area": (AREA, DWH_AREA_LU),
    "org_loc": (ORG_LOC, DWH_ORG_LOC_LU),
    "region_loc": (REGION_LOC, DWH_REGION_LOC_LU),
    "district_loc": (DISTRICT_LOC, DWH_DISTRICT_LOC_LU),
    "channel_loc": (CHANNEL_LOC, DWH_CHANNEL_LOC_LU),
    "sales": (SALES, DWH_SALES_TXN_MASTER),
}

# ---------------------------------------------------------------------------
# Archived chain > area > region > district hierarchy: only the name is
# tracked, an update also rewrites parent columns and reopens the row, and
# the close flag is 'Y'/'N'.
# ---------------------------------------------------------------------------


def _hierarchy(name, key, data, match, tracked, updated):
    return TableSpec(
        name=name,
        data=data,
        match_on=(match,),
        tracked=tracked,
        updated=updated,
        keys=(KeyRule(key, match),),
        layout=(key,) + tuple(c for c, _ in data) + AUDIT,
        flag="YN",
        reopen_on_change=True,
    )


HIER_AREA = _hierarchy(
    "DWH_AREA_LU",
    "AREA_KEY",
    (("CHAIN", "bigint"), ("AREA_ID", "bigint"), ("AREA_DESC", "string")),
    "AREA_ID",
    ("AREA_DESC",),
    ("AREA_DESC", "CHAIN"),
)
HIER_REGION = _hierarchy(
    "DWH_RGN_LU",
    "REGION_KEY",
    (("AREA", "bigint"), ("REGION_ID", "bigint"), ("CHAIN", "bigint"), ("REGION_DESC", "string")),
    "REGION_ID",
    ("REGION_DESC",),
    ("REGION_DESC", "AREA", "CHAIN"),
)
HIER_DISTRICT = _hierarchy(
    "DWH_DISTRICT_LU",
    "DISTRICT_KEY",
    (
        ("CHAIN", "bigint"),
        ("AREA", "bigint"),
        ("REGION_ID", "bigint"),
        ("DISTRICT_ID", "bigint"),
        ("DISTRICT_DESC", "string"),
    ),
    "DISTRICT_ID",
    ("DISTRICT_DESC",),
    ("DISTRICT_DESC", "AREA", "CHAIN"),
)
HIER_LOCATION = _hierarchy(
    "DWH_LOCATION_LU",
    "LOCATION_KEY",
    (("STOCKHOLDING_IND", "string"), ("LOCATION_ID", "bigint"), ("LOCATION_DESC", "string")),
    "LOCATION_ID",
    ("LOCATION_DESC",),
    ("LOCATION_DESC", "STOCKHOLDING_IND"),
)

# Corrected-policy bridge: matched and closed on the (location, group) pair.
SAFE_AREA_LU = TableSpec(
    name="DWH_AREA_LU",
    data=AREA.columns,
    match_on=("LOC_ID", "AREA_ID"),
    tracked=("AREA_DESC", "AREA_IS_ACTIVE_FLG"),
    keys=(KeyRule("AREA_KEY", "AREA_ID"),),
    layout=("AREA_KEY",) + tuple(c for c, _ in AREA.columns) + AUDIT,
)
