"""Explicit schemas for the input tables. They avoid a schema inference job and are required for streaming reads."""

PAYMENT_FEATURES = (*(f"v{i}" for i in range(1, 29)), "amount")
PATIENT_MEASUREMENTS = (
    "pregnancies",
    "glucose",
    "blood_pressure",
    "skin_thickness",
    "insulin",
    "bmi",
    "pedigree",
    "age",
)

# Schema of one line of a passenger file.
PASSENGER_FIELDS = """
    passenger_id bigint, survived int, pclass int, name string, sex string, age double, sib_sp int, parch int,
    ticket string, fare double, cabin string, embarked string"""

# Loan fields available at origination.
LOAN_FIELDS = """
    loan_id bigint, member_id bigint, issued_at timestamp_ntz, term string, grade string, emp_length string,
    home_ownership string, purpose string, channel string, policy_code int, joint_app boolean,
    loan_amount double, int_rate double, installment double, annual_inc double, dti double,
    earliest_cr_line string, bc_util double, bc_open_to_buy double, mths_since_last_delinq double,
    mths_since_last_record double, mths_since_last_major_derog double, mths_since_old_il_acct double,
    mths_since_recent_bc double, mths_since_recent_bc_dlq double, mths_since_recent_revol_delinq double,
    num_tl_120dpd_2m double, percent_bc_gt_75 double, revol_util double, il_util double, emp_title string,
    description string"""

TABLE_SCHEMAS = {
    "attribute_edges": """
        entity_id bigint, entity_type string, feed string, source_row bigint, attr_type string, attr_subtype string,
        attr_value string, start_ts timestamp_ntz, end_ts timestamp_ntz, modified_ts timestamp_ntz""",
    "attribute_blocklist": "attr_type string, attr_subtype string, attr_value string",
    "status_history": """
        entity_id bigint, entity_type string, status string, start_ts timestamp_ntz, end_ts timestamp_ntz""",
    "link_probes": "entity_id bigint, as_of timestamp_ntz",
    "loan_extract": """
        loan_id bigint, grade string, blade string, loan_amount string, annual_inc string, int_rate double,
        installment double, total_rev_hi_lim double, tot_hi_cred_lim bigint, tot_cur_bal string, net_return double""",
    "loan_book": f"{LOAN_FIELDS}, net_return double, defaulted int, loan_status string",
    "new_loans": LOAN_FIELDS,
    "manifest_edits": """
        edit_id bigint, project string, column_name string, treatment string, role string, encoding string""",
    "card_payments": f"""
        payment_id bigint, elapsed_s double, {", ".join(f"{name} double" for name in PAYMENT_FEATURES)},
        is_fraud int""",
    "patient_screenings": """
        patient_id bigint, pregnancies int, glucose int, blood_pressure int, skin_thickness int, insulin int,
        bmi double, pedigree double, age int, outcome int""",
    "passenger_lines": "line_no bigint, raw_line string",
    "curve_points": "seq bigint, pred double, actual double",
    "model_scores": """
        score_id bigint, model string, resample string, case_id bigint, obs string, pred string, c1 double,
        c2 double""",
}
