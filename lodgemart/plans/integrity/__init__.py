"""Full-table checks of declared primary key, foreign key and value constraints."""
