SELECT ronda, election, COLUMNS('_[cd]$') FROM walks WHERE is_leaf
