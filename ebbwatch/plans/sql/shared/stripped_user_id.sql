-- user_id without surrounding white space.
regexp_replace(user_id, '^' || {{white_space}} || '+|' || {{white_space}} || '+$', '', 'g')
