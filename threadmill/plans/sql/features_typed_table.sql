SELECT * REPLACE (
    nullif(PostId, '') AS PostId, nullif(PostTypeId, '') AS PostTypeId, nullif(UserId, '') AS UserId,
    nullif(Tags, '') AS Tags, nullif(ParentId, '') AS ParentId,
    CASE WHEN regexp_full_match(CreationDate, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}')
        THEN try_strptime(CreationDate, '%Y-%m-%dT%H:%M:%S.%g') END AS CreationDate,
    CASE WHEN regexp_full_match(UserDate, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}')
        THEN try_strptime(UserDate, '%Y-%m-%dT%H:%M:%S.%g') END AS UserDate,
    CASE WHEN regexp_full_match(LastAccess, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}')
        THEN try_strptime(LastAccess, '%Y-%m-%dT%H:%M:%S.%g') END AS LastAccess,
    CASE WHEN regexp_full_match(Reputation, '[0-9]{1,9}') THEN Reputation::BIGINT END AS Reputation,
    CASE WHEN regexp_full_match(ViewCount, '[0-9]{1,9}') THEN ViewCount::BIGINT END AS ViewCount
)
FROM loaded_feature
