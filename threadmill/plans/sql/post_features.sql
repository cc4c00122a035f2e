SELECT * FROM loaded_feature
