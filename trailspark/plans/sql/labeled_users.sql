SELECT id, has_labels FROM users WHERE has_labels
