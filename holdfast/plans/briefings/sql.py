"""Independent DuckDB reference queries that give the tests the expected output of the deterministic briefing jobs."""

NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _json_string(path: str, node: str = "profile") -> str:
    return f"CASE WHEN json_type({node}, '$.{path}') = 'VARCHAR' THEN {node} ->> '$.{path}' END"


def _json_number(path: str, node: str = "profile") -> str:
    return f"CASE WHEN json_type({node}, '$.{path}') IN {NUMBER_TYPES} THEN ({node} ->> '$.{path}')::DOUBLE END"


def _json_integer(path: str, kind: str = "BIGINT") -> str:
    return f"CASE WHEN {_json_number(path)} % 1 = 0 THEN TRY_CAST({_json_number(path)} AS {kind}) END"


def _json_fields(extractor, parent_path: str, field_names: str) -> str:
    return ", ".join(
        f"{extractor(f'{parent_path}.{name}')} AS {name}"
        for name in field_names.split()
    )


PARSED_BRIEFINGS = """(
    SELECT *, CASE WHEN json_valid(profile_json) THEN
        CASE WHEN json_type(profile_json) = 'OBJECT' THEN profile_json::JSON END END AS profile
    FROM briefings
)"""

LOAD_STORED_PROFILES_SQL = f"""
SELECT briefing_id, customer_id,
    {_json_fields(_json_string, "account_context", "industry business_model country market_tier account_tier company_size")},
    {_json_fields(_json_string, "account_context", "plan_type module support_level contract_type")},
    {_json_fields(_json_integer, "account_context", "tenure_months")},
    {_json_fields(_json_number, "churn_prediction", "probability")},
    {_json_fields(_json_string, "churn_prediction", "risk_level")},
    {_json_fields(_json_number, "churn_prediction", "renewal_probability_crm")},
    {_json_fields(_json_number, "revenue_forecast", "predicted_next_quarter_usd current_acv_usd lifetime_revenue_usd")},
    {_json_fields(_json_number, "revenue_forecast", "revenue_at_risk_usd")},
    {_json_integer("segmentation.cluster_id", "INT")} AS cluster_id,
    {_json_fields(_json_string, "segmentation", "cluster_label")},
    {_json_fields(_json_integer, "segmentation", "cluster_size")},
    {_json_fields(_json_number, "segmentation", "cluster_churn_rate cluster_mean_monthly_revenue_usd")},
    {_json_fields(_json_number, "segmentation", "cluster_mean_feature_adoption_pct")},
    {_json_fields(_json_number, "intelligence_scores", "risk_score revenue_potential_score priority_score")},
    {_json_fields(_json_string, "intelligence_scores", "engagement_level")},
    {_json_fields(_json_number, "intelligence_scores", "health_score csat_score nps_score")},
    {_json_fields(_json_integer, "intelligence_scores", "support_tickets")},
    CASE WHEN json_type(profile, '$.top_churn_drivers') = 'ARRAY' THEN [
        struct_pack(
            feature := {_json_string("feature", "item")}, value := {_json_number("value", "item")},
            shap_value := {_json_number("shap_value", "item")}, direction := {_json_string("direction", "item")}
        ) FOR item IN json_extract(profile, '$.top_churn_drivers[*]')
    ] END AS top_churn_drivers
FROM {PARSED_BRIEFINGS} WHERE profile IS NOT NULL
"""

VALIDATE_STORED_PROFILES_SQL = f"""
SELECT briefing_id, profile IS NOT NULL AS readable,
    [
        block FOR block IN ['account_context', 'churn_prediction', 'revenue_forecast', 'segmentation',
            'intelligence_scores', 'top_churn_drivers']
        IF coalesce(len(json_keys(profile, '$.' || block)) + json_array_length(profile, '$.' || block), 0) = 0
    ] AS missing_blocks,
    len(missing_blocks) = 0 AS complete,
    abs((f + abs(f)) / 2 * p - r) <= 0.01 + 0.00001 * abs(r) AS exposure_consistent
FROM (
    SELECT *, {_json_number("churn_prediction.probability")} AS p,
        {_json_number("revenue_forecast.predicted_next_quarter_usd")} AS f,
        {_json_number("revenue_forecast.revenue_at_risk_usd")} AS r
    FROM {PARSED_BRIEFINGS}
)
"""

PROFILE_FIGURES = f"""(
    SELECT briefing_id, abs(node.value::DOUBLE) AS figure
    FROM {PARSED_BRIEFINGS}, json_tree(profile) node WHERE node.type IN {NUMBER_TYPES}
)"""

COLLECT_PROFILE_FIGURES_SQL = f"""
SELECT briefing_id, count(figure)::INT AS numbers_found, list_sort(list_distinct(list(figure))) AS figures
FROM {PARSED_BRIEFINGS} LEFT JOIN {PROFILE_FIGURES} USING (briefing_id) WHERE profile IS NOT NULL GROUP BY briefing_id
"""

# DuckDB regexes do not support lookahead, so take the longest prefix of each amount that is not followed by a letter.
QUOTED_AMOUNTS = r"""(
    WITH pieces AS (
        SELECT DISTINCT briefing_id,
            regexp_extract(unnest(string_split(briefing_text, '$')[2:]), '^[0-9,.]*.?.?') AS piece
        FROM briefings
    ),
    longest AS (
        SELECT briefing_id, lower(piece[:max(n)]) AS amount
        FROM (SELECT *, unnest(generate_series(1, length(piece))) AS n FROM pieces)
        WHERE regexp_full_match(piece[:n], '[0-9,]+(\.[0-9]+)?[kKmM]?') AND NOT regexp_matches(piece[n + 1], '[A-Za-z]')
        GROUP BY briefing_id, piece
    )
    SELECT DISTINCT briefing_id, TRY_CAST(regexp_replace(amount, '[,km]', '', 'g') AS DOUBLE)
        * CASE amount[-1] WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1 END AS amount
    FROM longest WHERE regexp_matches(longest.amount, '[0-9]')
)"""

AUDIT_BRIEFING_FIGURES_SQL = f"""
WITH grounds AS (
    SELECT briefing_id, figure * times / per AS ground
    FROM {PROFILE_FIGURES}, unnest([1, 3, 4, 12]) a(times), unnest([1, 3, 4, 12]) b(per)
),
checked AS (
    SELECT briefing_id, amount, coalesce(bool_or(abs(amount - ground) <= greatest(1, 0.01 * ground)), false) AS traced
    FROM {QUOTED_AMOUNTS} LEFT JOIN grounds USING (briefing_id) GROUP BY ALL
)
SELECT briefing_id, customer_id, count(amount)::INT AS currency_figures_quoted,
    (count(*) FILTER (traced))::INT AS figures_traced_to_profile,
    coalesce(list(amount ORDER BY amount) FILTER (NOT traced), []) AS figures_requiring_review,
    count(*) FILTER (NOT traced) = 0 AS fully_traceable
FROM {PARSED_BRIEFINGS} LEFT JOIN checked USING (briefing_id)
WHERE profile IS NOT NULL AND briefing_text IS NOT NULL GROUP BY briefing_id, customer_id
"""

BRIEFING_AUDIT_SUMMARY_SQL = f"""
SELECT model_name, count(*) - count(fully_traceable) AS briefings_skipped, count(fully_traceable) AS briefings_audited,
    count(*) FILTER (fully_traceable) AS briefings_fully_traceable,
    count(fully_traceable) FILTER (finish_reason IS DISTINCT FROM 'STOP') AS briefings_truncated,
    coalesce(sum(currency_figures_quoted), 0)::BIGINT AS currency_figures_quoted,
    coalesce(sum(len(figures_requiring_review)), 0)::BIGINT AS figures_requiring_review
FROM briefings LEFT JOIN ({AUDIT_BRIEFING_FIGURES_SQL}) USING (briefing_id) GROUP BY model_name
"""

PUBLISH_EXECUTIVE_BRIEFINGS_SQL = f"""
WITH chosen AS (
    SELECT *, {_json_number("revenue_forecast.revenue_at_risk_usd")} AS exposure FROM {PARSED_BRIEFINGS}
    WHERE exposure IS NOT NULL AND briefing_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY written_at DESC, briefing_id DESC) = 1
    ORDER BY exposure DESC, customer_id LIMIT 5
)
SELECT (row_number() OVER (ORDER BY exposure DESC, customer_id))::INT AS briefing_rank, briefing_id, customer_id,
    exposure AS revenue_at_risk_usd, sum(exposure) OVER () AS combined_revenue_at_risk_usd,
    trim(briefing_text, ' ' || chr(9) || chr(10) || chr(13)) AS briefing_text,
    finish_reason IS DISTINCT FROM 'STOP' AS truncated,
    currency_figures_quoted, figures_requiring_review, fully_traceable
FROM chosen JOIN ({AUDIT_BRIEFING_FIGURES_SQL}) USING (briefing_id, customer_id)
"""
