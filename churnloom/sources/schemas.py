"""Explicit schemas for all input tables. Schema inference is never used."""

TABLE_SCHEMAS = {
    "member_dim": "member_key bigint, member_id string, date_of_death date",
    "member_history_dim": """
        member_history_key bigint, member_key bigint, member_id string,
        from_date date, thru_date date, update_date timestamp_ntz,
        physical_zip_code string, physical_county_key bigint, physical_county_name string,
        physical_postal_state_code string, physical_longitude double, physical_latitude double,
        esrd_flag string
    """,
    "eligibility_fact": """
        eligibility_key bigint, from_date date, thru_date date, primacy_order int,
        medical_coverage_flag string, pharmacy_coverage_flag string,
        void_flag string, deleted_flag string
    """,
    "member_month_fact": """
        member_month_key bigint, member_key bigint, member_history_key bigint,
        eligibility_key bigint, member_month_date date, member_month_year_month int,
        member_month_status_desc string, primacy_order int,
        product_type_code int, product_type_name string, product_name string,
        age_years int, cms_age_range_code string, cms_age_range_desc string, gender_code string
    """,
    "member_condition_fact": """
        member_month_key bigint, cchg_category_cnt int,
        cchg_grouping_code int, cchg_grouping_desc string,
        cchg_category_code int, cchg_category_desc string,
        cancer_severity_code int, cancer_severity_desc string,
        cancer_active_code int, cancer_active_desc string,
        copd_severity_code int, copd_severity_desc string,
        diabetes_severity_code int, diabetes_severity_desc string,
        hypertension_severity_code int, hypertension_severity_desc string,
        high_opioid_usage_flag string, polypharmacy_status_flag string, frequent_er_flag string,
        frequent_imaging_flag string, frequent_inpatient_admission_flag string,
        comorbidity_flag string
    """,
    "member_pcp_month_fact": """
        member_key bigint, month_date date, month_date_key int,
        practitioner_provider_history_key bigint, practice_provider_history_key bigint,
        provider_organization_key bigint, provider_organization_name string,
        organization_flag string
    """,
    "provider_history_dim": """
        provider_history_key bigint, provider_full_name string,
        provider_type_code string, provider_type_desc string,
        primary_specialty_key bigint, specialty_desc string,
        physical_zip_code string, primary_region string,
        physical_longitude double, physical_latitude double
    """,
    "county_svi": """
        county_key bigint, fips_county_code string, from_date date, thru_date date,
        rpl_theme1 double, rpl_theme2 double, rpl_theme3 double, rpl_theme4 double,
        rpl_themes double
    """,
    "member_crm_case_fact": """
        member_crm_case_key bigint, member_key bigint, member_crm_case_detail_key bigint,
        create_date_time timestamp_ntz, history_steps array<string>
    """,
    "claim_line_fact": """
        claim_number string, member_history_key bigint, claim_status_code int,
        claim_type_code int, service_thru_date date, billed_amt decimal(18,2),
        member_denial_amt decimal(18,2), net_allowed_amt decimal(18,2), load_date date
    """,
    "stored_features": """
        features_id string, window_stop date, member_id string,
        product_type_code int, product_name string, age int, gender_code string,
        member_physical_zip_code string, county_name string, state_code string,
        rpl_theme1 double, rpl_theme2 double, rpl_theme3 double, rpl_theme4 double,
        rpl_themes double, member_esrd_flag string, part_c_flag string, part_d_flag string,
        cc_disease_cnt bigint, cchg_cat_rollup_code int, cchg_cat int,
        cancer_severity_code int, copd_severity_code int, diabetes_severity_code int,
        hypertension_severity_code int, high_opioid_usage_flag string,
        polypharmacy_status_flag string, frequent_er_flag string, frequent_imaging_flag string,
        frequent_inpatient_admission_flag string, comorbidity_flag string,
        provider_organization_name string, practitioner_full_name string,
        practitioner_provider_type_code string, practitioner_primary_region string,
        contact_count bigint, denied_count bigint, denied_amt double, paid_count bigint,
        member_amt double, allowed_amt double, distance_in_km double,
        contact_topics string, quit_plan int
    """,
    "stored_scores": """
        features_id string, model_type string, model_id string, run_date date, run_id string,
        result_set string, member_id string, age int, county_name string, state_code string,
        quit_plan int, score double
    """,
}

# Normalized tables that grow over time. They may share one file, with `table_name` as the discriminator.
_LINK_SCHEMAS = {
    "eligibility_keyed": """
        eligibility_key bigint, eligibility_detail_key bigint, from_date date, thru_date date,
        primacy_order int
    """,
    "cchg_identification_bridge": "member_month_key bigint, cchg_identification_key bigint",
    "cchg_identification_fact": """
        cchg_identification_key bigint, cchg_detail_key bigint, primary_cchg_category_key bigint,
        cchg_category_cnt int
    """,
    "member_crm_case_history_bridge": "member_crm_case_key bigint, history_step string",
}

# Normalized lookup tables, which may share one file in the same way.
_LOOKUP_SCHEMAS = {
    "product_dim": "product_key bigint, product_type_code int, product_type_name string, product_name string",
    "age_gender_dim": """
        age_gender_key bigint, age_years int, cms_age_range_code string, cms_age_range_desc string,
        gender_code string
    """,
    "eligibility_detail_dim": """
        eligibility_detail_key bigint, medical_coverage_flag string, pharmacy_coverage_flag string,
        void_flag string, deleted_flag string
    """,
    "claim_detail_dim": "claim_detail_key bigint, claim_status_code int, claim_type_code int",
    "county_dim": "county_key bigint, fips_county_code string",
    "vw_datascience_svi": """
        fips string, from_date date, thru_date date,
        rpl_theme1 double, rpl_theme2 double, rpl_theme3 double, rpl_theme4 double, rpl_themes double
    """,
    "cchg_category_dim": """
        cchg_category_key bigint, cchg_grouping_code int, cchg_grouping_desc string,
        cchg_category_code int, cchg_category_desc string
    """,
    "cchg_detail_dim": """
        cchg_detail_key bigint, cancer_severity_code int, cancer_severity_desc string,
        cancer_active_code int, cancer_active_desc string,
        copd_severity_code int, copd_severity_desc string,
        diabetes_severity_code int, diabetes_severity_desc string,
        hypertension_severity_code int, hypertension_severity_desc string,
        high_opioid_usage_flag string, polypharmacy_status_flag string, frequent_er_flag string,
        frequent_imaging_flag string, frequent_inpatient_admission_flag string,
        comorbidity_flag string
    """,
    "specialty_dim": "specialty_key bigint, specialty_desc string",
    "provider_organization_dim": """
        provider_organization_key bigint, provider_organization_name string, organization_flag string
    """,
    "care_delivery_zip_to_region": "zip_code_name string, primary_region string",
    "member_crm_case_detail_dim": "member_crm_case_detail_key bigint, case_kind_desc string",
}

STACKED_TABLE_BY_NAME = dict.fromkeys(_LINK_SCHEMAS, "warehouse_links") | dict.fromkeys(
    _LOOKUP_SCHEMAS, "warehouse_lookups"
)

_SHARED_TABLES = (
    "member_dim",
    "member_history_dim",
    "stored_features",
    "stored_scores",
)

NORMALIZED_SCHEMAS = {
    **{name: TABLE_SCHEMAS[name] for name in _SHARED_TABLES},
    "member_month_keyed": """
        member_month_key bigint, member_key bigint, member_history_key bigint, eligibility_key bigint,
        product_key bigint, age_gender_key bigint, member_month_date date, member_month_year_month int,
        member_month_status_desc string, primacy_order int
    """,
    "claim_line_keyed": """
        claim_number string, member_history_key bigint, claim_detail_key bigint,
        service_thru_date date, billed_amt decimal(18,2), member_denial_amt decimal(18,2),
        net_allowed_amt decimal(18,2), load_date date
    """,
    "member_pcp_month_fact": """
        member_key bigint, month_date date, month_date_key int,
        practitioner_provider_history_key bigint, practice_provider_history_key bigint,
        provider_organization_key bigint
    """,
    "provider_history_dim": """
        provider_history_key bigint, provider_full_name string,
        provider_type_code string, provider_type_desc string, primary_specialty_key bigint,
        physical_zip_code string, physical_longitude double, physical_latitude double
    """,
    "member_crm_case_fact": """
        member_crm_case_key bigint, member_key bigint, member_crm_case_detail_key bigint,
        create_date_time timestamp_ntz
    """,
    **_LINK_SCHEMAS,
    **_LOOKUP_SCHEMAS,
}
