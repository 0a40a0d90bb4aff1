-- Valid post messages as rows of the warehouse posts table; replays kept.
WITH dec AS (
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
SELECT msg_seq, received_at, payload, all_ok AS valid,
       CASE WHEN NOT is_object THEN 'malformed' WHEN NOT all_ok THEN 'incomplete' END AS problem,
       CASE WHEN is_object AND json_type(payload, '$.id') = 'VARCHAR' THEN json_extract_string(payload, '$.id') END AS tweet_id,
       CASE WHEN is_object AND json_type(payload, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(payload, '$.user_id') AS BIGINT) END AS user_id,
       CASE WHEN is_object AND json_type(payload, '$.timestamp_ms') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(payload, '$.timestamp_ms'), '[0-9]+')
            THEN make_timestamp(CAST(json_extract_string(payload, '$.timestamp_ms') AS BIGINT) * 1000) END AS tweeted_at
FROM c

)
SELECT msg_seq, received_at,
       json_extract_string(payload, '$.id') AS id,
       json_extract_string(payload, '$.created_at') AS created_at,
       json_extract_string(payload, '$.text') AS text,
       CASE WHEN json_type(payload, '$.full_text') = 'VARCHAR' THEN json_extract_string(payload, '$.full_text') END AS full_text,
       CAST(json_extract_string(payload, '$.favorited') AS BOOLEAN) AS favorited,
       CAST(json_extract_string(payload, '$.retweeted') AS BOOLEAN) AS retweeted,
       CASE WHEN json_type(payload, '$.possibly_sensitive') = 'BOOLEAN' THEN CAST(json_extract_string(payload, '$.possibly_sensitive') AS BOOLEAN) END AS possibly_sensitive,
       json_extract_string(payload, '$.lang') AS lang,
       make_timestamp(CAST(json_extract_string(payload, '$.timestamp_ms') AS BIGINT) * 1000) AS timestamp_ms,
       TRY_CAST(json_extract_string(payload, '$.quote_count') AS INTEGER) AS quote_count,
       TRY_CAST(json_extract_string(payload, '$.reply_count') AS INTEGER) AS reply_count,
       TRY_CAST(json_extract_string(payload, '$.retweet_count') AS INTEGER) AS retweet_count,
       TRY_CAST(json_extract_string(payload, '$.favorite_count') AS INTEGER) AS favorite_count,
       CAST(json_extract_string(payload, '$.user_id') AS BIGINT) AS user_id,
       json_extract_string(payload, '$.user_name') AS user_name,
       json_extract_string(payload, '$.user_screen_name') AS user_screen_name,
       json_extract_string(payload, '$.user_location') AS user_location,
       json_extract_string(payload, '$.user_url') AS user_url,
       json_extract_string(payload, '$.user_description') AS user_description,
       json_extract_string(payload, '$.user_translator_type') AS user_translator_type,
       CAST(json_extract_string(payload, '$.user_protected') AS BOOLEAN) AS user_protected,
       CAST(json_extract_string(payload, '$.user_verified') AS BOOLEAN) AS user_verified,
       TRY_CAST(json_extract_string(payload, '$.user_followers_count') AS INTEGER) AS user_followers_count,
       TRY_CAST(json_extract_string(payload, '$.user_friends_count') AS INTEGER) AS user_friends_count,
       TRY_CAST(json_extract_string(payload, '$.user_listed_count') AS INTEGER) AS user_listed_count,
       TRY_CAST(json_extract_string(payload, '$.user_favourites_count') AS INTEGER) AS user_favourites_count,
       TRY_CAST(json_extract_string(payload, '$.user_statuses_count') AS INTEGER) AS user_statuses_count,
       json_extract_string(payload, '$.user_created_at') AS user_created_at,
       CAST(json_extract_string(payload, '$.user_geo_enabled') AS BOOLEAN) AS user_geo_enabled,
       CAST(json_extract_string(payload, '$.user_contributors_enabled') AS BOOLEAN) AS user_contributors_enabled,
       CAST(json_extract_string(payload, '$.user_is_translator') AS BOOLEAN) AS user_is_translator,
       CAST(json_extract_string(payload, '$.user_default_profile') AS BOOLEAN) AS user_default_profile,
       CASE WHEN json_type(payload, '$.hashtags') = 'VARCHAR' THEN json_extract_string(payload, '$.hashtags') END AS hashtags,
       json_extract_string(payload, '$.retweet_of_id') AS retweet_of_id,
       json_extract_string(payload, '$.in_reply_to_id') AS in_reply_to_id,
       json_extract_string(payload, '$.in_reply_to_screen_name') AS in_reply_to_screen_name,
       json_extract_string(payload, '$.in_reply_to_user_id') AS in_reply_to_user_id
FROM dec WHERE valid
