-- Whether all features of a record are finite.
len([x FOR x IN {{feature_list}} IF isfinite(x)]) = 23
