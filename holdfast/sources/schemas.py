"""Declared schemas of the CRM extract and its related feeds."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
DATE, TIMESTAMP = DateType(), TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def columns_of_type(table_schema: StructType, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns of the given type, in schema order."""
    return [
        field.name for field in table_schema if isinstance(field.dataType, data_type)
    ]


CUSTOMERS = "fact_customers"
TRANSACTIONS = "fact_transactions"
USAGE = "fact_usage_monthly"
EVENTS = "fact_engagement_events"
GEOGRAPHY = "dim_geography"
INDUSTRY = "dim_industry"
PRODUCT = "dim_product"
POSTING_LINES = "transaction_csv_lines"
SCORE_REQUESTS = "score_requests"
BRIEFINGS = "briefings"
DEPARTURES = "customer_departures"

ACTIVITY_TABLES = (TRANSACTIONS, USAGE, EVENTS)
FACT_TABLES = (CUSTOMERS, *ACTIVITY_TABLES)
DIMENSION_TABLES = (GEOGRAPHY, INDUSTRY, PRODUCT)
EXTRACT_TABLES = (*FACT_TABLES, *DIMENSION_TABLES)

# The physical tables that make up each fact table when a later extract is delivered incrementally.
LATER_EXTRACT_PARTS = {
    CUSTOMERS: ("later_customers",),
    TRANSACTIONS: (TRANSACTIONS, "later_transactions"),
    USAGE: (USAGE, "later_usage_monthly"),
    EVENTS: (EVENTS, "later_engagement_events"),
}

# The intended primary key of each table. The extract does not enforce uniqueness.
TABLE_KEYS = {
    CUSTOMERS: "customer_id",
    TRANSACTIONS: "transaction_id",
    USAGE: "usage_id",
    EVENTS: "engagement_event_id",
    GEOGRAPHY: "geo_id",
    INDUSTRY: "industry_id",
    PRODUCT: "product_id",
}
# In these tables, rows with the same key are always exact duplicates.
TABLES_WITH_ROW_ID = (USAGE, EVENTS)

ACCOUNT_MEASURES = {
    "employees": INT,
    "tenure_months": INT,
    "licenses_purchased": INT,
    "daily_active_users": INT,
    "support_tickets": INT,
    "escalated_tickets": INT,
    "health_score": DOUBLE,
    "csat_score": DOUBLE,
    "nps_score": DOUBLE,
    "renewal_probability": DOUBLE,
    "acv_usd": DOUBLE,
    "lifetime_revenue_usd": DOUBLE,
    "add_on_revenue_usd": DOUBLE,
    "last_invoice_amount_usd": DOUBLE,
    "discount_pct": DOUBLE,
    "payment_delay_days": DOUBLE,
}

USAGE_MEASURES = (
    "daily_active_users",
    "monthly_active_users",
    "feature_adoption_pct",
    "api_calls_monthly",
    "license_utilization_pct",
    "sessions_total",
    "avg_session_min",
    "mobile_sessions_pct",
    "integrations_active",
    "automations_triggered",
    "reports_generated",
    "storage_used_gb",
    "errors_logged",
    "uptime_pct",
)

POSTING_FIELDS = {
    "transaction_id": BIGINT,
    "customer_id": BIGINT,
    "transaction_date": DATE,
    "fiscal_quarter": STRING,
    "transaction_type": STRING,
    "net_revenue_usd": DOUBLE,
    "total_billed_usd": DOUBLE,
    "add_on_revenue_usd": DOUBLE,
    "discount_pct": DOUBLE,
    "payment_delay_days": DOUBLE,
    "auto_renewal": STRING,
    "payment_status": STRING,
}

SCHEMAS = {
    CUSTOMERS: schema(
        source_row=BIGINT,
        customer_id=BIGINT,
        geo_id=BIGINT,
        industry_id=BIGINT,
        product_id=BIGINT,
        csm_name=STRING,
        contract_start_date=STRING,
        contract_end_date=STRING,
        account_tier=STRING,
        company_size=STRING,
        contract_type=STRING,
        currency=STRING,
        legal_entity_type=STRING,
        price_sensitivity=STRING,
        renewal_risk_flag=STRING,
        executive_sponsor=STRING,
        competitor_mentioned=STRING,
        onboarding_completed=STRING,
        cluster_label=STRING,
        **ACCOUNT_MEASURES,
        churn=INT,
        next_quarter_revenue_usd=DOUBLE,
    ),
    TRANSACTIONS: schema(**POSTING_FIELDS, loaded_at=TIMESTAMP),
    USAGE: schema(
        usage_id=BIGINT,
        customer_id=BIGINT,
        workspace_no=INT,
        snapshot_month=STRING,
        **dict.fromkeys(USAGE_MEASURES, DOUBLE),
        loaded_at=TIMESTAMP,
    ),
    EVENTS: schema(
        engagement_event_id=BIGINT,
        customer_id=BIGINT,
        event_at=TIMESTAMP,
        event_type=STRING,
        sentiment=STRING,
        score=DOUBLE,
        resolution_days=DOUBLE,
        resolution_status=STRING,
        sla_breached=STRING,
        escalated_to_manager=STRING,
        follow_up_required=STRING,
        notes=STRING,
        loaded_at=TIMESTAMP,
    ),
    GEOGRAPHY: schema(
        source_row=BIGINT,
        geo_id=BIGINT,
        continent=STRING,
        subregion=STRING,
        country=STRING,
        iso2=STRING,
        city=STRING,
        currency=STRING,
        fx_rate_to_usd=DOUBLE,
        market_tier=STRING,
        gdp_per_capita_usd=INT,
        saas_maturity=STRING,
        country_weight=INT,
    ),
    INDUSTRY: schema(
        source_row=BIGINT,
        industry_id=BIGINT,
        industry=STRING,
        domain=STRING,
        business_model=STRING,
        regulatory_complexity=STRING,
        sector=STRING,
        relative_churn_risk=STRING,
        weight=INT,
    ),
    PRODUCT: schema(
        source_row=BIGINT,
        product_id=BIGINT,
        sku=STRING,
        plan_type=STRING,
        module=STRING,
        base_monthly_price_usd=INT,
        included_licenses=INT,
        api_limit_monthly=INT,
        sla_uptime_pct=DOUBLE,
        support_level=STRING,
        ai_features_included=STRING,
    ),
    POSTING_LINES: schema(
        line_id=BIGINT, file_name=STRING, received_at=TIMESTAMP, raw_line=STRING
    ),
    SCORE_REQUESTS: schema(
        request_id=BIGINT,
        customer_id=BIGINT,
        requested_at=TIMESTAMP,
        received_at=TIMESTAMP,
        caller=STRING,
    ),
    BRIEFINGS: schema(
        briefing_id=BIGINT,
        customer_id=BIGINT,
        written_at=TIMESTAMP,
        model_name=STRING,
        finish_reason=STRING,
        profile_json=STRING,
        briefing_text=STRING,
    ),
    DEPARTURES: schema(
        departure_id=BIGINT, customer_id=BIGINT, left_on=DATE, reason=STRING
    ),
}
