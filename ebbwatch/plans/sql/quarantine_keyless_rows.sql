-- The raw rows that name no user.
SELECT *, CASE WHEN user_id IS NULL THEN 'null' WHEN user_id = '' THEN 'empty' ELSE 'blank' END
    AS reason
FROM ({{raw_rows}}) WHERE coalesce({{stripped_user_id}}, '') = ''
