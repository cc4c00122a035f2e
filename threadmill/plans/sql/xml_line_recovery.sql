SELECT site, a['Id'] AS Id, a['PostTypeId'] AS PostTypeId, a['ParentId'] AS ParentId,
    a['CreationDate'] AS CreationDate, a['ViewCount'] AS ViewCount, a['OwnerUserId'] AS OwnerUserId,
    a['Tags'] AS Tags, a['Title'] AS Title, a['Body'] AS Body
FROM record WHERE file_name = 'Posts.xml'
