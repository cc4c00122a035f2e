SELECT page_id, link_no, href, css_class FROM anchor
