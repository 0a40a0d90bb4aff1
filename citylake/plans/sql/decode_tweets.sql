-- Each post message checked against the post contract: valid, malformed (not a JSON object) or incomplete.
WITH m AS (
  SELECT msg_seq, received_at, payload, coalesce(json_type(payload) = 'OBJECT', false) AS is_object
  FROM (SELECT msg_seq, received_at, CASE WHEN json_valid(payload) THEN payload END AS payload FROM tweet_messages)),
c AS (
  SELECT *, CASE WHEN is_object THEN
      coalesce(json_type(payload, '$.created_at') = 'VARCHAR', false)
      AND coalesce(json_type(payload, '$.id') = 'VARCHAR', false)
      AND coalesce(json_type(payload, '$.text') = 'VARCHAR', false)
      AND coalesce(json_type(payload, '$.lang') = 'VARCHAR', false)
      AND coalesce(json_type(payload, '$.user_name') = 'VARCHAR', false)
      AND coalesce(json_type(payload, '$.user_screen_name') = 'VARCHAR', false)
      AND coalesce(json_type(payload, '$.user_created_at') = 'VARCHAR', false)
      AND coalesce(json_type(payload, '$.timestamp_ms') = 'VARCHAR', false)
      AND coalesce(regexp_full_match(json_extract_string(payload, '$.timestamp_ms'), '[0-9]+'), false)
      AND coalesce(json_type(payload, '$.favorited') = 'BOOLEAN', false)
      AND coalesce(json_type(payload, '$.retweeted') = 'BOOLEAN', false)
      AND coalesce(json_type(payload, '$.user_protected') = 'BOOLEAN', false)
      AND coalesce(json_type(payload, '$.user_verified') = 'BOOLEAN', false)
      AND coalesce(json_type(payload, '$.user_geo_enabled') = 'BOOLEAN', false)
      AND coalesce(json_type(payload, '$.user_contributors_enabled') = 'BOOLEAN', false)
      AND coalesce(json_type(payload, '$.user_is_translator') = 'BOOLEAN', false)
      AND coalesce(json_type(payload, '$.user_default_profile') = 'BOOLEAN', false)
      AND coalesce(json_type(payload, '$.quote_count') IN ('BIGINT', 'UBIGINT'), false)
      AND coalesce(json_type(payload, '$.reply_count') IN ('BIGINT', 'UBIGINT'), false)
      AND coalesce(json_type(payload, '$.retweet_count') IN ('BIGINT', 'UBIGINT'), false)
      AND coalesce(json_type(payload, '$.favorite_count') IN ('BIGINT', 'UBIGINT'), false)
      AND coalesce(json_type(payload, '$.user_id') IN ('BIGINT', 'UBIGINT'), false)
      AND coalesce(json_type(payload, '$.user_followers_count') IN ('BIGINT', 'UBIGINT'), false)
      AND coalesce(json_type(payload, '$.user_friends_count') IN ('BIGINT', 'UBIGINT'), false)
      AND coalesce(json_type(payload, '$.user_listed_count') IN ('BIGINT', 'UBIGINT'), false)
      AND coalesce(json_type(payload, '$.user_favourites_count') IN ('BIGINT', 'UBIGINT'), false)
      AND coalesce(json_type(payload, '$.user_statuses_count') IN ('BIGINT', 'UBIGINT'), false)
      AND coalesce(coalesce(json_type(payload, '$.user_location'), 'NULL') IN ('NULL', 'VARCHAR'), false)
      AND coalesce(coalesce(json_type(payload, '$.user_url'), 'NULL') IN ('NULL', 'VARCHAR'), false)
      AND coalesce(coalesce(json_type(payload, '$.user_description'), 'NULL') IN ('NULL', 'VARCHAR'), false)
      AND coalesce(coalesce(json_type(payload, '$.user_translator_type'), 'NULL') IN ('NULL', 'VARCHAR'), false)
      AND coalesce(coalesce(json_type(payload, '$.in_reply_to_id'), 'NULL') IN ('NULL', 'VARCHAR'), false)
      AND coalesce(coalesce(json_type(payload, '$.in_reply_to_screen_name'), 'NULL') IN ('NULL', 'VARCHAR'), false)
      AND coalesce(coalesce(json_type(payload, '$.retweet_of_id'), 'NULL') IN ('NULL', 'VARCHAR'), false)
      AND coalesce(coalesce(json_type(payload, '$.in_reply_to_user_id'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT'), false)
    ELSE false END AS all_ok
  FROM m)
SELECT msg_seq, received_at, all_ok AS valid,
       CASE WHEN NOT is_object THEN 'malformed' WHEN NOT all_ok THEN 'incomplete' END AS problem,
       CASE WHEN is_object AND json_type(payload, '$.id') = 'VARCHAR' THEN json_extract_string(payload, '$.id') END AS tweet_id,
       CASE WHEN is_object AND json_type(payload, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(payload, '$.user_id') AS BIGINT) END AS user_id,
       CASE WHEN is_object AND json_type(payload, '$.timestamp_ms') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(payload, '$.timestamp_ms'), '[0-9]+')
            THEN make_timestamp(CAST(json_extract_string(payload, '$.timestamp_ms') AS BIGINT) * 1000) END AS tweeted_at
FROM c
