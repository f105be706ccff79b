-- Every event with its bag lookups, keys and conversion flags. Other definitions start from here,
-- and point it at other events by shadowing the name tracked_events.
WITH keyed AS (
    SELECT
        *,
        [entry.key FOR entry IN event_params] AS param_keys,
        [entry.value.string_value FOR entry IN event_params] AS texts,
        [entry.value.int_value FOR entry IN event_params] AS numbers,
        [entry.key FOR entry IN user_properties] AS property_keys,
        [entry.value.string_value FOR entry IN user_properties] AS properties,
        session_traffic_source_last_click.manual_campaign AS last_click
    FROM tracked_events
),
looked_up AS (
    SELECT
        * EXCLUDE (texts, numbers, properties, traffic_source),
        traffic_source AS first_touch,
        user_pseudo_id AS client_id,
        device.operating_system,
        numbers[list_position(param_keys, 'ga_session_id')] AS session_id,
        numbers[list_position(param_keys, 'ga_session_number')] AS session_number,
        texts[list_position(param_keys, 'page_title')] AS page_title,
        texts[list_position(param_keys, 'page_location')] AS page_location,
        texts[list_position(param_keys, 'page_referrer')] AS page_referrer,
        texts[list_position(param_keys, 'session_engaged')] AS session_engaged,
        texts[list_position(param_keys, 'ep_event_Label')] AS event_label,
        texts[list_position(param_keys, 'ep_button_Text')] AS event_button_text,
        properties[list_position(property_keys, 'up_mid')] AS mid,
        properties[list_position(property_keys, 'up_platform_Channel')] AS platform_channel,
        properties[list_position(property_keys, 'up_age')] AS age,
        properties[list_position(property_keys, 'up_gender')] AS gender,
        properties[list_position(property_keys, 'ep_tab_Status')] AS tab_status,
        properties[list_position(property_keys, 'ep_findprod_Age')] AS findprod_age,
        properties[list_position(property_keys, 'ep_findprod_Gender')] AS findprod_gender,
        properties[list_position(property_keys, 'ep_findprod_PersInfoYN')] AS findprod_persInfo_yn,
        properties[list_position(property_keys, 'ep_insu_CvrgCombine')] AS insu_cvrg_combine,
        properties[list_position(property_keys, 'ep_insu_GrtAmount')] AS insu_grt_amount,
        properties[list_position(property_keys, 'ep_insu_Period')] AS insu_period,
        properties[list_position(property_keys, 'ep_insu_PayPeriod')] AS insu_pay_period,
        properties[list_position(property_keys, 'ep_insu_SmokeYN')] AS insu_smoke_yn,
        properties[list_position(property_keys, 'ep_insu_HealthCustDscnt')]
            AS insu_health_cust_dscnt,
        properties[list_position(property_keys, 'ep_insu_MaturityAmount')] AS insu_maturity_amount,
        properties[list_position(property_keys, 'ep_insu_DiscountApply')] AS insu_discnt_apply,
        properties[list_position(property_keys, 'ep_insu_prodType')] AS insu_prod_type
    FROM keyed
)
SELECT
    *,
    client_id || coalesce(user_id, '') AS user_key,
    client_id || coalesce(session_id::VARCHAR, '') AS session_key,
    nullif(regexp_replace(page_location, '(?s)[?#].*', ''), '') AS page_path,
    [
        regexp_replace(part, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+\z', '', 'g')
        FOR part IN string_split(page_title, '>')
    ] AS crumbs,
    crumbs[2] AS insurance_name,
    make_timestamp(event_timestamp)::DATE AS utc_date,
    coalesce(user_id != '', false) AS is_login,
    coalesce(event_name = 'page_view', false) AS is_view,
    coalesce(starts_with(event_name, 'calc/'), false) AS is_quote,
    coalesce(starts_with(event_name, 'counsel/'), false) AS is_counsel,
    coalesce(contains(page_title, '상세'), false) AS on_detail,
    coalesce(contains(page_title, '청약진행'), false) AS on_application,
    on_detail AND coalesce(starts_with(event_name, 'detail/button'), false) AS is_click,
    is_view AND coalesce(contains(page_title, '가입완료'), false) AS is_signup
FROM looked_up
