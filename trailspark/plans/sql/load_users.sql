SELECT id, has_labels FROM users
