"""DuckDB SQL for linked accounts, traversing recursively from each contact's lowest account id."""

LINKED_CUSTOMER_ACCOUNTS = """
with recursive contacts as (
    select id, unnest([
        'email ' || nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                     'abcdefghijklmnopqrstuvwxyz'), ''),
        'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
    ]) as contact
    from customers
), ties as (
    select id, min(id) over (partition by contact) as first_user
    from contacts where contact is not null
), neighbours(id, other) as (
    select id, first_user from ties union select first_user, id from ties
), reached(origin, id) as (
    select first_user, first_user from ties
    union
    select origin, other from reached join neighbours using (id)
)
select id as customer_id, coalesce(min(origin), id) as group_id,
       count() over (partition by coalesce(min(origin), id)) as group_size
from customers left join reached using (id) group by id
"""
